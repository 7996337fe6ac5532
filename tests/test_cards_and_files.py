"""Reports over card postings, files, serials and documents, each against a plain Python version over the same rows."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from cyclebook.operators import cards
from cyclebook.plans import queries as q
from tests.conftest import bag, normalise

PAD = " \t\n\r\f\v"
POSTING = "nm_conta string, nm_cartao string, data_transacao date, desc_transacao string, sinal_vlr_transacao string, " \
          "vlr_transacao_original decimal(38,9), ingestion_ref_date string"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def account(row):
    return row.nm_conta.strip(PAD) if row.nm_conta is not None else None


def signed(row):
    a = row.vlr_transacao_original
    return a if a is None or row.sinal_vlr_transacao == "D" else -a


def queue_matches(postings):
    charges, reversals, out = defaultdict(list), [], []
    for r in postings:
        a, key = signed(r), (account(r), r.data_transacao, r.nm_cartao, r.desc_transacao)
        if a is None or None in key:
            continue
        if a > 0:
            charges[key[0], a].append(key[1:])
        elif a < 0 and r.desc_transacao.startswith("ESTORNO"):
            reversals.append((key[0], -a, *key[1:]))
    for c in charges.values():
        c.sort()
    for acct, amount, *rest in sorted(reversals, key=lambda r: (r[0], r[2], r[3], r[4])):
        own = charges[acct, amount]
        charge = own.pop(0) if own and own[0][0] <= rest[0] else (None, None, None)
        out.append((acct, amount, *rest, *charge))
    return bag(out)


def test_reversals_take_the_earliest_open_charge(spark, folder):
    assert bag(q.reversal_matches(spark, folder).collect()) == queue_matches(table(spark, folder, "card_postings"))


def test_reversals_in_a_long_queue(spark):
    start, rows = dt.date(2025, 1, 1), []
    for day in range(0, 60):
        back = day % 7 in (0, 3, 4, 5)
        rows += [(" 1", f"c{day % 3}", start + dt.timedelta(day // 2), "ESTORNO X" if back else "COMPRA X", "C" if back else "D", 5, "")] * (day % 3 + 1)
    postings = spark.createDataFrame([(*r[:5], Decimal(r[5]), r[6]) for r in rows], POSTING)
    got = bag(cards.reversal_matches(postings).collect())
    assert got == queue_matches(postings.collect()) and any(r[5] is None for r in got) and any(r[5] for r in got)


def test_instalment_plans(spark, folder):
    postings, plans = table(spark, folder, "card_postings"), defaultdict(Counter)

    def month(row):
        return int(row.ingestion_ref_date[:4]) * 12 + int(row.ingestion_ref_date[4:6]) - 1

    for r in postings:
        m = re.fullmatch(r"PARC (\d\d)/(\d\d) (\S.*)", (r.desc_transacao or "").strip(PAD), re.S)
        if m and 1 <= int(m[1]) <= int(m[2]):
            plans[account(r), m[3], int(m[2]), r.vlr_transacao_original, month(r) - int(m[1]) + 1][int(m[1])] += 1
    low, high = min(map(month, postings)), max(map(month, postings))
    want = {(*plan[:2], plan[2], normalise(plan[3]) if plan[3] is not None else None, f"{plan[4] // 12:04}{plan[4] % 12 + 1:02}", sum(k.values()),
             tuple(i for i in range(1, plan[2] + 1) if i not in k and low <= plan[4] + i - 1 <= high),
             tuple(sorted(i for i, n in k.items() if n > 1))) for plan, k in plans.items()}
    got = [(*map(normalise, r[:6]), tuple(r[6]), tuple(r[7])) for r in q.instalment_chains(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def followed(latest):
    out = []
    for (acct, card), (_, new) in latest.items():
        at, steps, seen = new, 1, {card}
        while (acct, at) in latest and at not in seen:
            seen.add(at)
            at, steps = latest[acct, at][1], steps + 1
        circle = (acct, at) in latest
        out.append((acct, card, new, None if circle else at, None if circle else steps))
    return bag(out)


def test_cards_are_followed_to_the_current_one(spark, folder):
    phrase, latest = "Cartão foi substituído por", {}
    for r in table(spark, folder, "card_postings"):
        text = r.desc_transacao or ""
        if text.startswith(phrase) and signed(r) == 0:
            acct, card, new = account(r), (r.nm_cartao or "").strip(PAD), text[len(phrase):].strip(PAD)
            if acct and card and new:
                latest[acct, card] = max(latest.get((acct, card), (dt.date.min, "")), (r.data_transacao or dt.date.min, new))
    assert bag(q.card_lineage(spark, folder).collect()) == followed(latest)


def test_long_chains_and_circles_of_cards(spark):
    steps = [(f"{i}", f"{i + 1}") for i in range(37)] + [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "e")]
    rows = [("1", old, None, f"Cartão foi substituído por {new}", "D", 0, "") for old, new in steps]
    got = cards.card_lineage(spark.createDataFrame([(*r[:5], Decimal(0), "") for r in rows], POSTING), lambda df, _: df.checkpoint())
    assert bag(got.collect()) == followed({("1", old): (None, new) for old, new in steps})


def test_differences_are_explained_by_lines(spark, folder):
    lines = defaultdict(list)
    for r in table(spark, folder, "card_postings"):
        if signed(r) is not None:
            lines[account(r), r.ingestion_ref_date].append(signed(r))
    want = set()
    for acct, date, total in {(account(r), r.ingestion_ref_date, r.debito_total - r.credito_total) for r in table(spark, folder, "card_totals")
                              if None not in (r.nm_conta, r.debito_total, r.credito_total)}:
        own = lines[acct, date]
        left = sum(own) - total
        if left:
            single = own.count(left)
            pairs = [] if single or len(own) > 2000 else [tuple(sorted(p)) for p in combinations(own, 2) if sum(p) == left]
            found = (left, None) if single else min(pairs, default=(None, None))
            want.add((acct, date, normalise(left), 1 if single else 2 if pairs else 0, single or len(pairs),
                      *[None if a is None else normalise(a) for a in found]))
    got = bag(q.difference_explained(spark, folder).collect())
    assert set(got) == want and max(got.values(), default=1) == 1


def test_serials_valid_at_the_cutoff(spark, folder):
    history = defaultdict(set)
    for r in table(spark, folder, "account_history"):
        serial = None if r.cod_conta_origem is None else int(r.cod_conta_origem)
        history[r.cod_conta].add((r.tmp_fim_validade or dt.datetime.max, serial))
    want = set()
    for acct, date in {(account(r), r.ingestion_ref_date) for r in table(spark, folder, "statement_accounts")}:
        later = [(end, s) for end, s in history.get(acct, ()) if end > dt.datetime.strptime(date, "%Y%m%d")] if acct is not None else []
        ends = [(s, None if end == dt.datetime.max else end) for end, s in later if end == min(e for e, _ in later)] if later else [(None, None)]
        want |= {(acct, date, s, end) for s, end in ends}
    got = bag(q.serial_at_cutoff(spark, folder).collect())
    assert set(got) == want and set(got.values()) == {1}


def test_files_that_share_records(spark, folder):
    files, landed = defaultdict(set), {}
    for feed in ("accounts", "transactions", "customers", "barcodes"):
        for r in table(spark, folder, f"statement_{feed}"):
            files[r.ingestion_source].add((feed, *[v for c, v in sorted(r.asDict().items()) if c not in ("ingestion_source", "ingestion_timestamp")]))
            landed[r.ingestion_source] = min(landed.get(r.ingestion_source, r.ingestion_timestamp), r.ingestion_timestamp)
    want = Counter()
    for pair in combinations(files, 2):
        a, b = sorted(pair, key=lambda f: (landed[f], f))
        common, x, y = len(files[a] & files[b]), len(files[a]), len(files[b])
        if common:
            relation = "REPEATS" if x == y == common else "EXTENDS" if x == common else "REPEATS_PART" if y == common else "CORRECTS"
            want[a, b, x, y, common, relation] += 1
    assert bag(q.file_overlap(spark, folder).collect()) == want


def test_documents_hold_the_lines_of_one_file(spark, folder):
    newest, run = {}, q.open_run(spark, folder)
    for r in run.new_rows(run.inputs.accounts).collect():
        key = (account(r), r.ingestion_ref_date)
        newest[key] = max(newest.get(key, (r.ingestion_timestamp, "")), (r.ingestion_timestamp, r.ingestion_source))
    lines = defaultdict(list)
    for r in run.new_rows(run.inputs.transactions).collect():
        key, a, text = (account(r), r.ingestion_ref_date), signed(r), r.desc_transacao or ""
        if newest.get(key, (0, 0))[1] == r.ingestion_source and (a or text.startswith("Isenção Parcela Anuidade")):
            date = r.data_transacao and r.data_transacao.strftime("%Y%m%d")
            lines[key].append((date, r.nm_cartao and r.nm_cartao.strip(PAD), r.desc_transacao, a))
    documents = q.statement_documents(spark, folder)
    assert documents.schema["CPF"].metadata and documents.schema["TRANSACTIONS"].dataType.elementType["CARTAO"].metadata
    for r in documents.collect():
        want = sorted(lines[r.CONTA, r.BILLING_DATE_FIM], key=lambda x: [(v is not None, v or (0 if i == 3 else "")) for i, v in enumerate(x)])
        assert want and [tuple(t) for t in r.TRANSACTIONS] == want
