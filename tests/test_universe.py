"""Tests for parsing, limiting, indexing and hashing the symbol universe."""

import hashlib

import pytest

from hourgrid.operators.universe import (
    limit_symbols,
    add_symbol_index,
    parse_universe,
    universe_identity,
)
from tests.support import setting, values


def make_universe(spark, *bodies):
    return parse_universe(
        spark.createDataFrame([(body,) for body in bodies], "body STRING")
    )


@pytest.mark.parametrize(
    ("bodies", "symbols"),
    [
        (["BUSDT, AUSDT\n#OLDUSDT AUSDT"], ["AUSDT", "BUSDT"]),
        (["# watch", None, ""], ["watch"]),
        (["a\u00a0A\u2003é\u0085b#\t,,"], ["A", "a", "b#", "é"]),
    ],
)
def test_parse_universe_tokenizes_symbols(spark, bodies, symbols):
    assert values(make_universe(spark, *bodies), "symbol") == symbols


def test_limit_symbols_keeps_first_symbols_in_code_point_order(spark):
    universe_df = make_universe(spark, "b B 1 a")
    assert values(limit_symbols(universe_df, 2), "symbol") == ["1", "B"]
    assert limit_symbols(universe_df, 0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        limit_symbols(universe_df, -1)


def test_symbol_index_and_hash_use_global_order_across_partitions(spark):
    # The last two symbols sort differently in UTF-16 than by code point.
    symbols = sorted([f"S{index}" for index in range(3000)] + ["\uff21", "\U0001d504"])
    universe_df = make_universe(spark, *symbols[::-1])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert values(add_symbol_index(universe_df), "place") == list(
            range(1, len(symbols) + 1)
        )
        assert universe_identity(universe_df) == (
            len(symbols),
            hashlib.sha256("".join(symbols).encode()).hexdigest()[:16],
        )


def test_universe_hash_matches_known_value(spark):
    assert universe_identity(make_universe(spark, "AAVEUSDT 1INCHUSDT")) == (
        2,
        "8bd2e9735fc87779",
    )
