"""Readers for the input tables, each with its fixed schema.

Every table lives as ``<data_dir>/<name>.parquet``. Reading with an explicit
schema keeps the raw exports as strings (measures are cast by the cleaning
operators, never inferred) and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_HOURLY_KEYS = [("market", _S), ("zone", _S), ("file_name", _S), ("line_no", _L),
                ("start_date", _S), ("end_date", _S)]

# Installed-capacity measure columns of the yearly export, in export order.
CAPACITY_COLUMNS = ["biomass", "hydropower", "wind_offshore", "wind_onshore", "photovoltaics",
                    "other_renewable", "nuclear", "lignite", "hard_coal", "fossil_gas",
                    "pumped_storage", "other_conventional"]

# Measure columns of each raw export.
EXPORT_MEASURES = {
    "gen_export": ["wind_offshore", "wind_onshore", "photovoltaics"],
    "load_export": ["grid_load"],
    "price_export": ["price"],
    "capacity_export": CAPACITY_COLUMNS,
}

SCHEMAS: dict[str, T.StructType] = {
    "gen_export": _schema(*_HOURLY_KEYS, *[(c, _S) for c in EXPORT_MEASURES["gen_export"]]),
    "load_export": _schema(*_HOURLY_KEYS, ("grid_load", _S)),
    "price_export": _schema(("market", _S), ("file_name", _S), ("line_no", _L),
                            ("start_date", _S), ("end_date", _S), ("price", _S)),
    "capacity_export": _schema(*_HOURLY_KEYS, *[(c, _S) for c in CAPACITY_COLUMNS]),
    "zone_registry": _schema(("zone", _S), ("system_id", _L), ("market", _S), ("operator", _S)),
    "tech_params": _schema(("technology", _S), ("kind", _S), ("lifetime_years", _I),
                           ("invest_per_mw", _D), ("invest_per_mwh", _D), ("invest_per_mw_in", _D),
                           ("invest_per_mw_out", _D), ("marginal_cost", _D), ("efficiency_in", _D),
                           ("efficiency_out", _D)),
    "plan_capacity": _schema(("plan_id", _L), ("system_id", _L), ("zone", _S), ("technology", _S),
                             ("capacity_kind", _S), ("amount", _D)),
    "sched_runs": _schema(("run_id", _L), ("model", _S), ("plan_id", _L), ("system_id", _L),
                          ("year", _I), ("isolated", _B), ("solved_at", T.TimestampType())),
    "sched_generation": _schema(("run_id", _L), ("firm", _S), ("technology", _S), ("zone", _S),
                                ("hour_of_year", _I), ("mwh", _D)),
    "sched_storage": _schema(("run_id", _L), ("firm", _S), ("technology", _S), ("zone", _S),
                             ("hour_of_year", _I), ("injection_mwh", _D), ("extraction_mwh", _D),
                             ("level_mwh", _D)),
    "sched_flow": _schema(("run_id", _L), ("firm", _S), ("from_zone", _S), ("to_zone", _S),
                          ("hour_of_year", _I), ("mwh", _D)),
    "sched_market": _schema(("run_id", _L), ("zone", _S), ("hour_of_year", _I), ("demand_mwh", _D),
                            ("price", _D), ("shed_mwh", _D)),
    "model_runs": _schema(("run_id", _L), ("model", _S), ("plan_id", _L), ("system_id", _L),
                          ("year", _I), ("isolated", _B), ("solved_at", T.TimestampType())),
    "model_units": _schema(("run_id", _L), ("firm", _S), ("technology", _S), ("zone", _S), ("hour_of_year", _I),
                           ("mwh", _D), ("injection_mwh", _D), ("extraction_mwh", _D), ("level_mwh", _D)),
    "model_trade": _schema(("run_id", _L), ("firm", _S), ("from_zone", _S), ("to_zone", _S),
                           ("hour_of_year", _I), ("mwh", _D), ("sold_mwh", _D)),
    "model_market": _schema(("run_id", _L), ("zone", _S), ("hour_of_year", _I), ("demand_mwh", _D),
                            ("price", _D), ("shed_mwh", _D)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by its fixed schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).gen_export``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
