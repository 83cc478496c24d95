"""Declarative data contracts over the Gold tables.

A contract names a table, a kind and its columns. Six kinds: ``not_null``,
``unique`` (NULLs ignored), ``unique_combination`` (NULLs grouped),
``accepted_values``, ``expression`` (a SQL predicate on the column, with an
optional ``where`` filter) and ``relationship`` (every non-NULL value exists
in a parent table's field). Row-level kinds of one table are fused into a
single aggregate; uniqueness is a grouped count; relationships are anti joins.
Each contract reports its violation count with PASS or FAIL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KINDS = ("not_null", "accepted_values", "expression")


@dataclass(frozen=True)
class Contract:
    table: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    expression: str | None = None
    where: str | None = None
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        cols = "_".join(self.columns)
        return f"{self.table}.{cols}.{self.kind}"


def _c(table: str, kind: str, *columns: str, **kw) -> Contract:
    return Contract(table, kind, tuple(columns), **kw)


# The warehouse contracts: 29 tests over the game and store dimensions, both
# facts and the dashboard view.
GOLD_CONTRACTS = [
    _c("dim_games", "not_null", "game_id"),
    _c("dim_games", "unique", "game_id"),
    _c("dim_games", "not_null", "unified_name"),
    _c("dim_games", "unique", "steam_appid"),
    _c("dim_games", "expression", "metacritic_score", expression="between 0 and 100", where="metacritic_score is not null"),
    _c("dim_stores", "not_null", "store_id"),
    _c("dim_stores", "unique", "store_id"),
    _c("dim_stores", "not_null", "name"),
    _c("dim_stores", "unique", "name"),
    _c("dim_stores", "accepted_values", "source_type", values=("api", "scraping")),
    _c("fact_prices", "unique_combination", "game_id", "store_id", "collected_at"),
    _c("fact_prices", "not_null", "price_id"),
    _c("fact_prices", "unique", "price_id"),
    _c("fact_prices", "not_null", "game_id"),
    _c("fact_prices", "relationship", "game_id", parent=("dim_games", "game_id")),
    _c("fact_prices", "not_null", "store_id"),
    _c("fact_prices", "relationship", "store_id", parent=("dim_stores", "store_id")),
    _c("fact_prices", "not_null", "price"),
    _c("fact_prices", "expression", "price", expression="> 0"),
    _c("fact_prices", "not_null", "currency"),
    _c("fact_popularity_history", "unique_combination", "game_id", "day"),
    _c("fact_popularity_history", "not_null", "game_id"),
    _c("fact_popularity_history", "relationship", "game_id", parent=("dim_games", "game_id")),
    _c("fact_popularity_history", "not_null", "day"),
    _c("fact_popularity_history", "expression", "avg_player_count", expression=">= 0", where="avg_player_count is not null"),
    _c("v_popularity_dashboard", "unique_combination", "game_id", "day"),
    _c("v_popularity_dashboard", "not_null", "game_id"),
    _c("v_popularity_dashboard", "not_null", "day"),
    _c("v_popularity_dashboard", "not_null", "unified_name"),
]


def _row_violation(c: Contract):
    col = F.col(c.columns[0])
    if c.kind == "not_null":
        bad = col.isNull()
    elif c.kind == "accepted_values":
        bad = ~col.isin(*c.values)
    else:
        bad = ~F.expr(f"{c.columns[0]} {c.expression}")
        if c.where:
            bad = F.expr(c.where) & bad
    return F.count_if(F.coalesce(bad, F.lit(False)))


def run_contracts(spark: SparkSession, tables: dict[str, DataFrame], contracts: list[Contract] = GOLD_CONTRACTS) -> DataFrame:
    """One row per contract: ``contract, table_name, kind, violations, status``, in the given order."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Contract]]] = {}
    for i, c in enumerate(contracts):
        if c.kind in ROW_KINDS:
            by_table.setdefault(c.table, []).append((i, c))
    for table, items in by_table.items():
        agg = tables[table].agg(*[_row_violation(c).alias(f"v{i}") for i, c in items])
        parts.append(
            agg.select(
                F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"v{i}").cast("long").alias("violations")) for i, _ in items])).alias("r")
            ).select("r.*")
        )
    for i, c in enumerate(contracts):
        df = tables[c.table]
        if c.kind == "unique":
            groups = df.filter(F.col(c.columns[0]).isNotNull()).groupBy(*c.columns).count().filter("count > 1")
        elif c.kind == "unique_combination":
            groups = df.groupBy(*c.columns).count().filter("count > 1")
        elif c.kind == "relationship":
            parent_table, field = c.parent
            parent = tables[parent_table].select(F.col(field).alias("_p")).filter(F.col("_p").isNotNull())
            child = df.filter(F.col(c.columns[0]).isNotNull())
            groups = child.join(parent, child[c.columns[0]] == parent["_p"], "left_anti")
        else:
            continue
        parts.append(groups.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(i).alias("i"), "violations"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    meta = spark.createDataFrame(
        [(i, c.name, c.table, c.kind) for i, c in enumerate(contracts)], "i int, contract string, table_name string, kind string"
    )
    return (
        meta.join(result, "i")
        .select(
            "i",
            "contract",
            "table_name",
            "kind",
            "violations",
            F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        )
        .orderBy("i")
        .drop("i")
    )
