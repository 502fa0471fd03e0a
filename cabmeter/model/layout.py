"""The weights table: one row per tensor (model_id, tensor, shape, weights).

Tensor names (row-major weights):

* ``scaler.mean``, ``scaler.stddev`` [6] - standardisation of the six
  continuous features (training mean and sample standard deviation);
* ``emb.0`` [24, 12], ``emb.1`` [2, 1], ``emb.2`` [7, 4];
* ``bn_cont.weight|bias|running_mean|running_var`` [6];
* ``layers.k.weight`` [h_k, w_k] (w_0 = 23, w_k = h_(k-1)), ``layers.k.bias``
  [h_k] and ``layers.k.bn.weight|bias|running_mean|running_var`` [h_k];
* ``out.weight`` [1, h_(L-1)], ``out.bias`` [1].

The completeness check runs as one Spark job over all models at once and
never collects a model's weights; only a chosen, validated model is brought
to the Spark driver (a few thousand numbers) to be shipped to scoring tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.model.network import EMB_SHAPES, INPUT_WIDTH, N_CONT

MAX_HIDDEN_LAYERS = 3
_LAYER_RE = r"^layers\.([0-9]+)\."
_BN_PARTS = ("weight", "bias", "running_mean", "running_var")


def _shape(*dims) -> Column:
    return F.array(*[d if isinstance(d, Column) else F.lit(d) for d in dims]).cast("array<int>")


def _expected_tensors() -> Column:
    """Array of (tensor, shape) structs a complete model must hold, given L and widths."""
    fixed = [("scaler.mean", _shape(N_CONT)), ("scaler.stddev", _shape(N_CONT))]
    fixed += [(f"emb.{i}", _shape(n, w)) for i, (n, w) in enumerate(EMB_SHAPES)]
    fixed += [(f"bn_cont.{part}", _shape(N_CONT)) for part in _BN_PARTS]
    items = [F.struct(F.lit(name).alias("tensor"), shape.alias("shape")) for name, shape in fixed]
    for k in range(MAX_HIDDEN_LAYERS):
        h = F.col(f"w{k}")
        w = F.lit(INPUT_WIDTH) if k == 0 else F.col(f"w{k - 1}")
        per_layer = [(f"layers.{k}.weight", _shape(h, w)), (f"layers.{k}.bias", _shape(h))]
        per_layer += [(f"layers.{k}.bn.{part}", _shape(h)) for part in _BN_PARTS]
        for name, shape in per_layer:
            items.append(
                F.when(F.col("L") > k, F.struct(F.lit(name).alias("tensor"), shape.alias("shape")))
            )
    last = F.coalesce(*[F.when(F.col("L") == k + 1, F.col(f"w{k}")) for k in range(MAX_HIDDEN_LAYERS)])
    items.append(F.struct(F.lit("out.weight").alias("tensor"), _shape(F.lit(1), last).alias("shape")))
    items.append(F.struct(F.lit("out.bias").alias("tensor"), _shape(1).alias("shape")))
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def shape_txt(c: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ","), F.lit("]"))


def validate_models(models: DataFrame) -> DataFrame:
    """One row per model_id: complete, hidden_layers (L when complete) and the first problem found.

    One grouping gathers each model's tensor names, shapes and value counts
    (never its weights); array functions check them.  Tensors with other names
    do no harm unless they belong to a layer beyond the last.
    """
    finite = F.filter("weights", lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    tensor = F.struct(
        F.col("tensor").alias("name"),
        F.col("shape").cast("array<int>").alias("shape"),
        F.size("weights").alias("values"),
        F.size(finite).alias("finite"),
        F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, x: acc * x.cast("bigint")).alias("wanted"),
        F.expr(f"try_cast(regexp_extract(tensor, '{_LAYER_RE}', 1) AS int)").alias("layer"),
    )
    held = models.groupBy("model_id").agg(F.array_sort(F.collect_list(tensor)).alias("held"))
    names = held.withColumn("names", F.transform("held", lambda t: t["name"])).withColumn(
        "numbers", F.transform(F.filter("held", lambda t: t["name"].rlike(r"^layers\.[0-9]+\.weight$")), lambda t: t["layer"])
    )

    def width(k: int) -> Column:
        found = F.filter("held", lambda t: t["name"] == F.lit(f"layers.{k}.weight"))
        return F.try_element_at(F.try_element_at(found, F.lit(1))["shape"], F.lit(1))

    layers = names.withColumn("L", F.size(F.array_distinct("numbers"))).withColumns(
        {f"w{k}": width(k) for k in range(MAX_HIDDEN_LAYERS)}
    )
    numbered = F.col("L").between(1, MAX_HIDDEN_LAYERS) & (F.array_max("numbers") == F.col("L") - 1)
    expected = layers.withColumn("expected", F.when(numbered, _expected_tensors()))

    def first(items: Column, text) -> Column:
        return F.try_element_at(F.transform(items, text), F.lit(1))

    def held_shape(name: Column) -> Column:
        return F.try_element_at(F.filter("held", lambda t: t["name"] == name), F.lit(1))["shape"]

    twice = F.filter(F.array_distinct("names"), lambda n: F.size(F.filter("names", lambda m: m == n)) > 1)
    missing = F.filter("expected", lambda e: ~F.array_contains("names", e["tensor"]))
    beyond = F.filter("held", lambda t: t["layer"] >= F.col("L"))
    misshapen = F.filter("expected", lambda e: ~held_shape(e["tensor"]).eqNullSafe(e["shape"]))
    partial = F.filter("held", lambda t: ~(t["values"].eqNullSafe(t["wanted"]) & t["finite"].eqNullSafe(t["wanted"])))
    problem = F.coalesce(
        first(twice, lambda n: F.concat(F.lit("tensor appears twice: "), n)),
        F.when(
            ~F.coalesce(numbered, F.lit(False)),
            F.concat(F.lit("hidden layers must be numbered 0 to L-1 with L from 1 to 3, found "), F.col("L").cast("string")),
        ),
        first(missing, lambda e: F.concat(F.lit("missing tensor "), e["tensor"])),
        first(beyond, lambda t: F.concat(F.lit("unexpected tensor "), t["name"])),
        first(misshapen, lambda e: F.concat(
            F.lit("tensor "), e["tensor"], F.lit(" has shape "), F.coalesce(shape_txt(held_shape(e["tensor"])), F.lit("NULL")),
            F.lit(", expected "), shape_txt(e["shape"]),
        )),
        first(partial, lambda t: F.concat(
            F.lit("tensor "), F.coalesce(t["name"], F.lit("NULL")), F.lit(" holds "), t["finite"].cast("string"), F.lit(" finite of "),
            t["values"].cast("string"), F.lit(" values, expected "), F.coalesce(t["wanted"].cast("string"), F.lit("NULL")),
        )),
    )
    return expected.withColumn("problem", problem).select(
        "model_id",
        F.col("problem").isNull().alias("complete"),
        F.when(F.col("problem").isNull(), F.col("L")).cast("int").alias("hidden_layers"),
        "problem",
    )


def load_model(models: DataFrame, model_id: int, require_complete: bool = True) -> dict:
    """Bring one model's tensors to the Spark driver as NumPy arrays keyed by tensor name."""
    one = models.where(F.col("model_id") == F.lit(model_id))
    if require_complete:
        verdict = validate_models(one).collect()
        if not verdict:
            raise ValueError(f"model {model_id} not found")
        if not verdict[0]["complete"]:
            raise ValueError(f"model {model_id} is incomplete: {verdict[0]['problem']}")
    params = {}
    for row in one.select("tensor", "shape", "weights").collect():
        params[row["tensor"]] = np.asarray(row["weights"], dtype=np.float64).reshape(tuple(row["shape"]))
    return params


def model_rows(model_id: int, params: dict) -> list[tuple]:
    """Rows of the weights table for one model's parameters."""
    return [
        (int(model_id), name, [int(d) for d in np.shape(value)], [float(x) for x in np.ravel(value)])
        for name, value in params.items()
    ]


MODEL_TABLE_DDL = "model_id bigint, tensor string, shape array<int>, weights array<double>"


def save_model(spark: SparkSession, model_id: int, params: dict, path: str) -> DataFrame:
    """Write one model in the weights-table layout and return it read back."""
    df = spark.createDataFrame(model_rows(model_id, params), MODEL_TABLE_DDL)
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
