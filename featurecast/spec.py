"""Feature specs: which input columns feed the model and how each is encoded.

A spec is the target column plus an ordered list of input columns, each with
an encoder type:

* ``date``: three features ``c_year``, ``c_month``, ``c_day``;
* ``label_encoder`` (category): one feature ``c``;
* ``as_label`` (bucket, with ``coeff``): one feature ``c``;
* ``text_encoder`` (chars, with ``max_length`` L): features ``c0`` … ``c{L-1}``.

Specs are stored as two small tables, ``run_configs`` (one row of settings
per spec) and ``config_columns`` (one row per input column). They are loaded
onto the driver as plain Python objects: they are settings, bounded by the
number of columns, not data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurecast.functions.encoders import DATE_SUFFIXES

DATE = "date"
CATEGORY = "label_encoder"
BUCKET = "as_label"
CHARS = "text_encoder"
ENCODER_TYPES = (DATE, CATEGORY, BUCKET, CHARS)

# Settings a drafted spec gets when nothing else is said.
DEFAULT_SETTINGS = {
    "delimiter": "tab",
    "batch_size": 8192,
    "dim_embed": 64,
    "dim_hidden": 128,
    "epochs": 10,
    "output_dir_name": "outputs",
}


class SpecError(ValueError):
    """A spec that cannot be used; `problems` lists (position, column, problem)."""

    def __init__(self, message: str, problems: list[tuple] | None = None):
        super().__init__(message)
        self.problems = problems or []


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    name: str
    encoder_type: str
    coeff: float | None = None
    max_length: int | None = None

    def outputs(self) -> list[str]:
        """Names of the features this column produces, in layout order."""
        if self.encoder_type == DATE:
            return [self.name + s for s in DATE_SUFFIXES]
        if self.encoder_type == CHARS:
            return [f"{self.name}{i}" for i in range(int(self.max_length or 0))]
        return [self.name]


@dataclass(frozen=True)
class RunSettings:
    batch_size: int = 8192
    dim_embed: int = 64
    dim_hidden: int = 128
    epochs: int = 10
    delimiter: str = "tab"
    output_dir_name: str | None = "outputs"


@dataclass(frozen=True)
class FeatureSpec:
    target: str
    columns: tuple[ColumnSpec, ...]
    settings: RunSettings = field(default_factory=RunSettings)
    config_id: int | None = None
    name: str | None = None

    def of_type(self, encoder_type: str) -> list[ColumnSpec]:
        return [c for c in self.columns if c.encoder_type == encoder_type]

    @property
    def input_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def feature_names(self) -> list[str]:
        return [f for c in self.columns for f in c.outputs()]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def check(self, data_columns: list[str] | None = None, allow_absent: bool = False) -> None:
        """Raise SpecError listing every problem; see `spec_problems`."""
        problems = local_spec_problems(self, data_columns)
        if allow_absent:
            problems = [p for p in problems if p[2] != "absent_column"]
        if problems:
            lines = "; ".join(f"{p[1]} at {p[0]}: {p[2]}" for p in problems)
            raise SpecError(f"spec {self.config_id}: {lines}", problems)


def spec_from_rows(target: str, rows: list[dict], settings: RunSettings | None = None,
                   config_id: int | None = None, name: str | None = None) -> FeatureSpec:
    cols = []
    for r in sorted(rows, key=lambda r: r["position"]):
        coeff = r.get("coeff")
        if coeff is not None and coeff != coeff:  # NaN read from a table means unset
            coeff = None
        cols.append(ColumnSpec(int(r["position"]), r["column_name"], r["encoder_type"],
                               None if coeff is None else float(coeff),
                               None if r.get("max_length") is None else int(r["max_length"])))
    return FeatureSpec(target, tuple(cols), settings or RunSettings(), config_id, name)


def load_spec(config_columns: DataFrame, run_configs: DataFrame, config_id: int) -> FeatureSpec:
    """Load one spec from the two config tables (a few dozen rows) onto the driver."""
    conf = run_configs.filter(F.col("config_id") == config_id).collect()
    if not conf:
        raise SpecError(f"no run config {config_id}")
    c = conf[0].asDict()
    settings = RunSettings(
        batch_size=int(c["batch_size"]), dim_embed=int(c["dim_embed"]),
        dim_hidden=int(c["dim_hidden"]), epochs=int(c["epochs"]),
        delimiter=c.get("delimiter") or "tab", output_dir_name=c.get("output_dir_name"),
    )
    rows = [r.asDict() for r in config_columns.filter(F.col("config_id") == config_id)
            .dropDuplicates(["config_id", "position"]).collect()]
    return spec_from_rows(c["target_column"], rows, settings, config_id, c.get("config_name"))


def local_spec_problems(spec: FeatureSpec, data_columns: list[str] | None) -> list[tuple]:
    """Problems of one spec as (position, column_name, problem), in position order."""
    problems = []
    seen: set[str] = set()
    outputs_by_pos = {c.position: c.outputs() for c in spec.columns}
    for c in spec.columns:
        if c.encoder_type not in ENCODER_TYPES:
            problems.append((c.position, c.name, "unknown_type"))
        if c.encoder_type == BUCKET and (c.coeff is None or c.coeff <= 0):
            problems.append((c.position, c.name, "bad_coeff"))
        if c.encoder_type == CHARS and (c.max_length is None or c.max_length < 1):
            problems.append((c.position, c.name, "bad_max_length"))
        if c.name in seen:
            problems.append((c.position, c.name, "repeated_column"))
        seen.add(c.name)
        if data_columns is not None and c.name not in data_columns:
            problems.append((c.position, c.name, "absent_column"))
        if c.name == spec.target:
            problems.append((c.position, c.name, "target_as_feature"))
        if c.encoder_type == CHARS:
            others = set(data_columns or []) | {o.name for o in spec.columns}
            for pos, outs in outputs_by_pos.items():
                if pos != c.position:
                    others |= set(outs)
            others.discard(c.name)
            if any(o in others for o in c.outputs()):
                problems.append((c.position, c.name, "name_clash"))
    return problems


def spec_problems(config_columns: DataFrame, run_configs: DataFrame,
                  data_columns: list[str]) -> DataFrame:
    """One row per problem of every spec in the config tables.

    Problems: unknown_type, bad_coeff, bad_max_length, repeated_column (on the
    later position), absent_column, target_as_feature, name_clash (an output
    of a text column equal to another input or output name, or to a column
    of the data; reported on the text column). Valid specs give no rows.
    """
    spark = config_columns.sparkSession
    cc = config_columns.dropDuplicates(["config_id", "position"]).alias("cc")
    rc = run_configs.select("config_id", "target_column")
    data = spark.createDataFrame([(c,) for c in data_columns], "data_column string")
    base = cc.join(F.broadcast(rc), "config_id", "left")

    checks = []
    et, name = F.col("encoder_type"), F.col("column_name")
    checks.append(base.filter(~et.isin(*ENCODER_TYPES)).withColumn("problem", F.lit("unknown_type")))
    checks.append(base.filter((et == BUCKET) & (F.col("coeff").isNull() | F.isnan("coeff")
                                                | (F.col("coeff") <= 0)))
                  .withColumn("problem", F.lit("bad_coeff")))
    checks.append(base.filter((et == CHARS) & (F.col("max_length").isNull() | (F.col("max_length") < 1)))
                  .withColumn("problem", F.lit("bad_max_length")))
    w = Window.partitionBy("config_id", "column_name").orderBy("position")
    checks.append(base.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") > 1).drop("_k")
                  .withColumn("problem", F.lit("repeated_column")))
    checks.append(base.join(F.broadcast(data), name == F.col("data_column"), "left_anti")
                  .withColumn("problem", F.lit("absent_column")))
    checks.append(base.filter(name == F.col("target_column")).withColumn("problem", F.lit("target_as_feature")))

    # Output names of every spec column, then text outputs that meet another name.
    outputs = base.select(
        "config_id", "position", "column_name", "encoder_type",
        F.explode(
            F.when(et == DATE, F.array(*[F.concat(name, F.lit(s)) for s in DATE_SUFFIXES]))
            .when((et == CHARS) & (F.col("max_length") >= 1),
                  F.transform(F.sequence(F.lit(0), F.col("max_length") - 1),
                              lambda i: F.concat(name, i.cast("string"))))
            .when(et == CHARS, F.array().cast("array<string>"))
            .otherwise(F.array(name))).alias("output"))
    names = (outputs.select("config_id", "position", F.col("output").alias("other"))
             .unionByName(base.select("config_id", "position", F.col("column_name").alias("other"))))
    text_out = outputs.filter(F.col("encoder_type") == CHARS)
    spec_clash = (text_out.alias("t")
                  .join(names.alias("n"),
                        (F.col("t.config_id") == F.col("n.config_id")) & (F.col("t.output") == F.col("n.other"))
                        & (F.col("t.position") != F.col("n.position"))
                        & (F.col("n.other") != F.col("t.column_name")))
                  .select("t.config_id", "t.position", "t.column_name"))
    data_clash = (text_out.join(F.broadcast(data), F.col("output") == F.col("data_column"))
                  .filter(F.col("data_column") != F.col("column_name"))
                  .select("config_id", "position", "column_name"))
    clash = spec_clash.unionByName(data_clash).distinct().withColumn("problem", F.lit("name_clash"))
    checks.append(clash)

    cols = ["config_id", "position", "column_name", "problem"]
    out = checks[0].select(*cols)
    for c in checks[1:]:
        out = out.unionByName(c.select(*cols))
    return out.select(F.col("config_id").cast("int"), F.col("position").cast("int"),
                      "column_name", "problem").distinct()
