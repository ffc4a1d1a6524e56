"""Entry-to-exit matching, compared with a plain queue per account, coin and book."""

import math
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from regimekit.operators import positions
from regimekit.operators.quality import dedupe_fills
from regimekit.plans import wallets
from regimekit.sources.fills import raw_fills, type_fills
from regimekit.sources.sentiment import published
from regimekit.sources.tables import read_table


def by_queue(fills, index):
    """The expected result from lists of rows."""
    newest = {}
    for r in index:
        if r.date and r.classification:
            newest[r.date] = min(newest.get(r.date, (math.inf, "")), (-r.timestamp, r.classification))
    of = lambda r: newest.get(r.trade_date, (0, None))[1]
    number = lambda x: 0.0 if x is None or math.isnan(x) else x
    books = defaultdict(list)
    for r in fills:
        said = (r.direction or "").lower()
        if r.account is None or ("long" in said) == ("short" in said) or r.size_tokens is None or math.isnan(r.size_tokens):
            continue
        size = Decimal(repr(r.size_tokens)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        if size > 0 and ("open" in said or "close" in said or "liquidated" in said):
            books[r.account, r.coin, "long" in said].append((r, "open" in said, size))
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    for rows in books.values():
        none_first = lambda x: (x is not None, x)
        rows.sort(key=lambda x: tuple(none_first(x[0][c]) for c in positions.ORDER))
        line = deque()
        for r, is_entry, size in rows:
            if is_entry:
                line.append([r, size])
                continue
            left = size
            while left:
                entry, part = None, left
                if line:
                    entry, part = line[0][0], min(left, line[0][1])
                    line[0][1] -= part
                    if not line[0][1]:
                        line.popleft()
                left -= part
                share = float(part) / float(size)
                total = out[entry is not None, of(entry) if entry else None, of(r)]
                volume = abs(number(r.size_usd)) * share
                total[0] += number(r.closed_pnl) * share
                total[1] += volume
                total[2] += volume * (r.timestamp_ms - entry.timestamp_ms) / 3_600_000 if entry else 0
    return {k: (p, v, h / v if v and k[0] else None) for k, (p, v, h) in out.items()}


def same(found, wanted):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for x, y in zip(found[key], values, strict=True):
            assert (x is None) == (y is None) and (x is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)), key


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_matches_a_queue(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    fills = type_fills(dedupe_fills(raw_fills(spark, tables_dir))).collect()
    index = published(read_table(spark, tables_dir, "fear_greed")).collect()
    same(wallets.entry_exit_regime_pnl(spark, tables_dir).collect(), by_queue(fills, index))


def test_exits_take_the_oldest_entries_and_only_earlier_ones(spark):
    day = 86_400_000
    rows = [  # time, direction, quantity, pnl
        (0, "Close Long", 1.0, 5.0),  # nothing is open yet
        (1, "Open Long", 2.0, 0.0),
        (2, "Open Short", 9.0, 0.0),  # another book
        (day, "open long", 1.0, 0.0),
        (day + 1, "Close Long", 2.5, 10.0),
        (3 * day, "Liquidated Cross Long", 1.5, -3.0),  # half a token is open
        (3 * day + 1, "Open Long", 4.0, 0.0),
        (3 * day + 2, "Long > Short", 4.0, 99.0),  # names both books
        (3 * day + 3, "Close Long", 0.0, 99.0),
    ]
    fills = spark.createDataFrame(rows, "timestamp_ms long, direction string, size_tokens double, closed_pnl double").selectExpr(
        "*", "'A' as account", "'X' as coin", "timestamp_ms as trade_id", "timestamp'2024-01-01' as received_at", "100D as size_usd",
        "'' as timestamp_ist", "date_add(date'2024-01-01', cast(timestamp_ms div 86400000 as int)) as trade_date", "1D as execution_price",
        "'' as side", "0D as start_position", "'' as transaction_hash", "1L as order_id", "true as crossed", "0D as fee",
    )
    index = spark.sql(
        "select * from values (date'2024-01-01', 1L, 'Fear'), (date'2024-01-02', 1L, 'Greed'), (date'2024-01-02', 2L, 'Neutral') "
        "as t(date, timestamp, classification)"
    )
    found = positions.entry_exit_regime_pnl(fills, index).collect()
    assert sum(r.total_pnl for r in found) == pytest.approx(12.0)
    same(found, by_queue(fills.collect(), index.collect()))
    assert {(r.has_entry, r.entry_classification, r.exit_classification): round(r.total_pnl, 6) for r in found} == {
        (False, None, "Fear"): 5.0, (True, "Fear", "Neutral"): 8.0, (True, "Neutral", "Neutral"): 2.0,
        (True, "Neutral", None): -1.0, (False, None, None): -2.0,
    }


def test_fills_are_put_in_order_once_and_keep_only_what_is_needed(spark):
    rows = [("a", "X", "Open Long", 0, 1, 2.0), ("a", "X", "Close Long", 5, 2, 3.0), ("a", None, "Open Long", 0, 3, 1.0), ("a", "X", "Open Long", None, 4, 1.0)]
    given = spark.createDataFrame(rows, "account string, coin string, direction string, timestamp_ms long, trade_id long, size_tokens double")
    fills = type_fills(given.selectExpr("*", *(f"cast(null as string) as {c}" for c in ("timestamp_ist", "side", "size_usd", "closed_pnl"))))
    found = positions.placed(positions.booked(fills), ["trade_id"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(" not in plan and "transaction_hash" not in plan
    # A fill without a coin is left out. So is one without a time, but the others lie behind its quantity.
    assert sorted((r.trade_id, float(r.low), float(r.high)) for r in found.collect()) == [(1, 1.0, 3.0), (2, 0.0, 3.0)]
