"""Scoring feature rows with a loaded model, in Arrow batches on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cabmeter.model.network import predict, scale_conts
from cabmeter.session import ship_code
from cabmeter.spec import CAT_COLS, CONT_COLS


def _column(batch: pa.RecordBatch, name: str, dtype) -> np.ndarray:
    arr = batch.column(batch.schema.get_field_index(name))
    return arr.to_numpy(zero_copy_only=False).astype(dtype)


def score(features: DataFrame, params: dict, keep=(), floor: float = 1e-5, out_col: str = "prediction") -> DataFrame:
    """Add ``prediction`` to raw-scale feature rows.

    Continuous values are standardised with the model's own scaler (stddev
    floored at ``floor``) before the evaluation-mode forward pass.  Rows with
    a NULL feature get a NULL prediction.  The model's parameters travel
    with the task closure; they are a few thousand numbers.
    """
    ship_code()
    keep = list(keep)
    mean, sd = params["scaler.mean"], params["scaler.stddev"]
    inputs = features.select(*keep, *[c for c in (*CAT_COLS, *CONT_COLS) if c not in keep])
    out_schema = T.StructType(
        [f for f in inputs.schema.fields if f.name in keep] + [T.StructField(out_col, T.DoubleType(), True)]
    )

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            cats = np.stack([_column(batch, c, "float64") for c in CAT_COLS], axis=1) if n else np.zeros((0, 3))
            conts = np.stack([_column(batch, c, "float64") for c in CONT_COLS], axis=1) if n else np.zeros((0, 6))
            valid = ~(np.isnan(cats).any(axis=1) | np.isnan(conts).any(axis=1))
            if n:
                for c in CAT_COLS + CONT_COLS:
                    col = batch.column(batch.schema.get_field_index(c))
                    if col.null_count:
                        valid &= ~np.asarray(col.is_null().to_numpy(zero_copy_only=False))
            pred = np.full(n, np.nan)
            if valid.any():
                pred[valid] = predict(params, cats[valid].astype(np.int64), scale_conts(conts[valid], mean, sd, floor))
            mask = ~valid
            cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            cols.append(pa.array(pred, type=pa.float64(), mask=mask))
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields]))

    return inputs.mapInArrow(run, out_schema)


def _arrow_type(dt):
    return to_arrow_type(dt)


def score_many(features: DataFrame, models: dict, keep=(), floor: float = 1e-5) -> DataFrame:
    """Score every model of ``models`` (model_id -> params) in one pass over ``features``.

    Emits one row per (input row, model) with ``model_id`` and ``prediction``,
    so several models are compared with a single scan of the rows.
    """
    ship_code()
    keep = list(keep)
    inputs = features.select(*keep, *[c for c in (*CAT_COLS, *CONT_COLS) if c not in keep])
    out_schema = T.StructType(
        [f for f in inputs.schema.fields if f.name in keep]
        + [T.StructField("model_id", T.LongType(), False), T.StructField("prediction", T.DoubleType(), True)]
    )
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    order = sorted(models)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cats = np.stack([_column(batch, c, "float64") for c in CAT_COLS], axis=1)
            conts = np.stack([_column(batch, c, "float64") for c in CONT_COLS], axis=1)
            valid = ~(np.isnan(cats).any(axis=1) | np.isnan(conts).any(axis=1))
            for model_id in order:
                params = models[model_id]
                pred = np.full(n, np.nan)
                if valid.any():
                    scaled = scale_conts(conts[valid], params["scaler.mean"], params["scaler.stddev"], floor)
                    pred[valid] = predict(params, cats[valid].astype(np.int64), scaled)
                cols = [batch.column(batch.schema.get_field_index(k)) for k in keep]
                cols.append(pa.array(np.full(n, model_id, dtype=np.int64)))
                cols.append(pa.array(pred, type=pa.float64(), mask=~valid))
                yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return inputs.mapInArrow(run, out_schema)
