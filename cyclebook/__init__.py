"""Card-statement loads on Spark: stage issuer feeds incrementally, validate and
route invoices and transactions, build statement summary and detail tables,
keep rejected rows and reconcile each load with control totals."""

__version__ = "0.1.0"
