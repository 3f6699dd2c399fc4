"""The next-day close network: 600 inputs, two 64-unit ReLU layers, one linear
output. Forward passes run in Arrow batches on the executors with the weights
broadcast; training is data-parallel mini-batch Adam with per-epoch parameter
averaging (iterative parameter mixing), one Spark job per epoch.

Weights are a dict ``name -> numpy array`` with the layers ``w1 (64, 600)``,
``b1 (64,)``, ``w2 (64, 64)``, ``b2 (64,)``, ``w3 (64,)`` and ``b3 ()``. Only the
weights (about 43k numbers) and per-epoch sums ever reach the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

INPUTS = 600
HIDDEN = 64
LAYERS = ["w1", "b1", "w2", "b2", "w3", "b3"]


def shapes(inputs: int = INPUTS, hidden: int = HIDDEN) -> dict[str, tuple[int, ...]]:
    return {"w1": (hidden, inputs), "b1": (hidden,), "w2": (hidden, hidden), "b2": (hidden,), "w3": (hidden,), "b3": ()}


def fixed_weights(inputs: int = INPUTS, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Deterministic weights for checks: every weight entry is sin(k)/100 with k its
    row-major index in its tensor; hidden biases 0.01, output bias 0.5."""
    out = {}
    for name, shp in shapes(inputs, hidden).items():
        size = int(np.prod(shp)) if shp else 1
        if name.startswith("w"):
            out[name] = (np.sin(np.arange(size, dtype=np.float64)) / 100.0).reshape(shp)
        elif name == "b3":
            out[name] = np.array(0.5)
        else:
            out[name] = np.full(shp, 0.01)
    return out


def init_weights(seed: int, inputs: int = INPUTS, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Fresh weights drawn uniformly in +-1/sqrt(fan_in), per layer."""
    rng = np.random.default_rng(seed)
    fan = {"w1": inputs, "b1": inputs, "w2": hidden, "b2": hidden, "w3": hidden, "b3": hidden}
    return {n: rng.uniform(-1, 1, size=s) / math.sqrt(fan[n]) for n, s in shapes(inputs, hidden).items()}


def forward(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    h1 = np.maximum(x @ w["w1"].T + w["b1"], 0.0)
    h2 = np.maximum(h1 @ w["w2"].T + w["b2"], 0.0)
    return h2 @ w["w3"] + w["b3"]


def _stack(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64) if len(features) else np.zeros((0, INPUTS))


def predict(df: DataFrame, weights: dict[str, np.ndarray], features: str = "features", out: str = "prediction", lens: Lens | None = None) -> DataFrame:
    """Append the network's output for each row's flat feature array, seen through the ``lens`` it was trained with."""
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in weights.items()})

    @F.pandas_udf(T.DoubleType())
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series(forward(lens.features(_stack(batch)) if lens else _stack(batch), bc.value))

    return df.withColumn(out, run(F.col(features)))


# ---------------------------------------------------------------- storage

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def weights_frame(spark: SparkSession, weights: dict[str, np.ndarray]) -> DataFrame:
    rows = [
        (name, i, [int(s) for s in np.shape(weights[name])], [float(v) for v in np.ravel(weights[name])])
        for i, name in enumerate(LAYERS)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def weights_from_frame(df: DataFrame) -> dict[str, np.ndarray]:
    """Weights back from their table; bounded by the model size."""
    out = {}
    for r in df.orderBy("position").collect():
        out[r["layer"]] = np.array(r["values"], dtype=np.float64).reshape(tuple(r["shape"]))
    return out


# ---------------------------------------------------------------- training


def _flatten(w: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.ravel(w[n]) for n in LAYERS])


def _unflatten(v: np.ndarray, shp: dict[str, tuple[int, ...]]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n in LAYERS:
        size = int(np.prod(shp[n])) if shp[n] else 1
        out[n] = v[i:i + size].reshape(shp[n])
        i += size
    return out


def _huber_grad(e: np.ndarray, delta: float = 1.0):
    a = np.abs(e)
    loss = np.where(a <= delta, 0.5 * e * e, delta * (a - 0.5 * delta))
    grad = np.where(a <= delta, e, delta * np.sign(e))
    return loss, grad


def _step_grads(x: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray], grads: dict[str, np.ndarray] | None = None):
    """Each row's loss and the gradients of the mean loss, written into the arrays of ``grads`` if given."""
    grads = {n: np.empty_like(w[n]) for n in LAYERS} if grads is None else grads
    h1 = x @ w["w1"].T
    h1 += w["b1"]
    np.maximum(h1, 0.0, out=h1)
    h2 = h1 @ w["w2"].T
    h2 += w["b2"]
    np.maximum(h2, 0.0, out=h2)
    p = h2 @ w["w3"] + w["b3"]
    loss, g = _huber_grad(p - y)
    g = g / len(y)
    np.matmul(h2.T, g, out=grads["w3"])
    grads["b3"][...] = g.sum()
    d2 = np.outer(g, w["w3"])
    d2 *= h2 > 0
    np.matmul(d2.T, h1, out=grads["w2"])
    np.sum(d2, axis=0, out=grads["b2"])
    d1 = d2 @ w["w2"]
    d1 *= h1 > 0
    np.matmul(d1.T, x, out=grads["w1"])
    np.sum(d1, axis=0, out=grads["b1"])
    return loss, grads


@dataclass
class Lens:
    """How a network sees the examples: its columns for the target and the part
    ('train', 'val' or other) each example plays, and the features that it reads. ``low`` and ``width``
    scale all features, ``target_low`` and ``target_width`` the target."""

    target: str = "target"
    split: str = "split"
    inputs: np.ndarray | None = None
    low: np.ndarray | float = 0.0
    width: np.ndarray | float = 1.0
    target_low: float = 0.0
    target_width: float = 1.0

    def features(self, rows: np.ndarray, kind: type = np.float64) -> np.ndarray:
        if np.ndim(self.low) or np.ndim(self.width) or self.low != 0 or self.width != 1:
            rows = (rows.astype(np.float64) - self.low) / self.width
        x = rows.astype(kind, copy=False)
        return x if self.inputs is None else x[:, self.inputs]

    def targets(self, values: np.ndarray) -> np.ndarray:
        return (values.astype(np.float64) - self.target_low) / self.target_width


#: Numbers that each day adds to a window.
DAY = 20


def overlaid(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows in one flat array, and where each begins. A window that continues the one before it
    by some days adds only these days' numbers."""
    size = features.shape[1]
    new, rest = np.full(len(features), size), np.arange(1, len(features))
    for days in range(DAY, size, DAY):
        near = rest[(features[rest, :DAY] == features[rest - 1, days:days + DAY]).all(axis=1)]
        near = near[(features[near, :size - days] == features[near - 1, days:]).all(axis=1)]
        new[near] = days
        rest = rest[new[rest] == size]
    return np.concatenate([row[size - n:] for row, n in zip(features, new)]), np.cumsum(new) - size


def packed(data: DataFrame, lenses: Iterable[Lens]) -> DataFrame:
    """The examples of each task in few blocks of NumPy arrays, kept for all epochs. Windows of one series overlap, so
    where a task has successive ones, a block takes a small part of their size."""
    columns = sorted({c for lens in lenses for c in (lens.target, lens.split)})
    splits = {lens.split for lens in lenses}

    def pack(batches):
        for rows in batches:
            if len(rows):
                features = np.stack(rows["features"].to_numpy())
                values, starts = overlaid(features)
                block = {c: rows[c].fillna("").to_numpy().astype("U5") if c in splits else rows[c].to_numpy() for c in columns}
                yield pd.DataFrame({"block": [pickle.dumps((values, starts, features.shape[1], block), protocol=5)]})

    ordered = data.select("ticker", "date", "features", *columns).sortWithinPartitions("ticker", "date")
    return ordered.mapInPandas(pack, "block binary").persist()


def unpacked(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """A view of every window in the blocks' flat array, where those of the examples are, and their other columns."""
    parts = [pickle.loads(b) for b in blocks]
    before = np.cumsum([0] + [len(values) for values, *_ in parts])
    starts = np.concatenate([starts + n for (_, starts, *_), n in zip(parts, before)])
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([values for values, *_ in parts]), parts[0][2])
    return windows, starts, {c: np.concatenate([block[c] for *_, block in parts]) for c in parts[0][3]}


#: Tasks send parameters as whole numbers in rows of this many, so that Spark can add
#: them up as they come, with the same result in any order.
COLUMNS = 32
#: Binary digits behind the point of parameters, first and second moments, and losses.
DIGITS = {"p": 44, "m": 50, "v": 56, "loss": 32}
#: Tasks that add up the parameters, about 1,300 numbers each for a model of the usual size.
SUM_TASKS = 8
SUMS = [f"c{i}" for i in range(COLUMNS)]
STATE_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("chunk", T.IntegerType()),
                             *[T.StructField(c, T.LongType()) for c in SUMS]])


def whole_numbers(values: np.ndarray, kind: str) -> np.ndarray:
    """Values in fixed point, one row for each ``COLUMNS`` of them. What is too large
    even for a sum, as after a diverged step, is cut off."""
    scaled = np.rint(np.clip(np.nan_to_num(values) * 2.0 ** DIGITS[kind], -(2.0**62), 2.0**62)).astype(np.int64)
    return np.pad(scaled, (0, -len(scaled) % COLUMNS)).reshape(-1, COLUMNS)


def _adam(p: np.ndarray, m: np.ndarray, v: np.ndarray, g: np.ndarray, t: int, lr: float, spare: np.ndarray,
          beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> None:
    """Step ``t`` along the gradient ``g``, changing parameters and moments in place. ``g`` and
    ``spare``, an array of its size, are overwritten, as new arrays at each step would cost more than the sums."""
    m *= beta1
    m += np.multiply(g, 1 - beta1, out=spare)
    v *= beta2
    np.multiply(g, g, out=g)
    v += np.multiply(g, 1 - beta2, out=g)
    np.sqrt(np.divide(v, 1 - beta2 ** t, out=spare), out=spare)
    spare += eps
    np.divide(m, 1 - beta1 ** t, out=g)
    g *= lr
    g /= spare
    p -= g


def _epoch_fn(bc_models, batch: int, seed: int, epoch: int, train: bool):
    """Per partition and model: the validation loss of the broadcast weights on its
    'val' rows, and shuffled mini-batch Adam in single precision from the broadcast state on its 'train'
    rows. Emits the trained parameters and moments, weighted by its share of all training rows, and a row of
    counts and losses."""
    def run(batches):
        from pyspark import TaskContext

        blocks = [b for batch in batches for b in batch.column("block").to_pylist()]
        if not blocks:
            return
        windows, starts, columns = unpacked(blocks)
        pid = TaskContext.get().partitionId() if TaskContext.get() else 0
        for name, (lens, state, lr) in bc_models.value.items():
            shp, split, target, meta = state["shapes"], columns[lens.split], lens.targets(columns[lens.target]), np.zeros(5)
            val, tr = np.flatnonzero(split == "val"), np.flatnonzero(split == "train")
            for s in range(0, len(val), 1024):
                some = val[s:s + 1024]
                loss, _ = _huber_grad(forward(lens.features(windows[starts[some]]), _unflatten(state["params"], shp)) - target[some])
                meta[:2] += len(some), loss.sum()
            if train and len(tr):
                p, m, v = (state[k].astype(np.float32) for k in ("params", "m", "v"))
                g, spare = np.empty_like(p), np.empty_like(p)
                w, grads, t = _unflatten(p, shp), _unflatten(g, shp), int(state["t"])  # views, which follow each step
                y = target.astype(np.float32)
                order = np.random.default_rng([seed, epoch, pid]).permutation(tr)
                for s in range(0, len(order), batch):
                    some = order[s:s + batch]
                    loss, _ = _step_grads(lens.features(windows[starts[some]], np.float32), y[some], w, grads)
                    meta[3] += loss.sum()
                    t += 1
                    _adam(p, m, v, g, t, lr, spare)
                share = len(tr) / state["rows"]
                meta[2], meta[4] = len(tr), (t - state["t"]) * share
                for kind, numbers in (("p", p), ("m", m), ("v", v)):
                    yield _sums(name, kind, whole_numbers(numbers.astype(np.float64) * share, kind))
            yield _sums(name, "loss", whole_numbers(meta, "loss"))

    return run


def _sums(model: str, kind: str, numbers: np.ndarray) -> pa.RecordBatch:
    names = [pa.array([name] * len(numbers), pa.string()) for name in (model, kind)]
    chunk = pa.array(np.arange(len(numbers), dtype=np.int32))
    return pa.RecordBatch.from_arrays([*names, chunk, *map(pa.array, np.ascontiguousarray(numbers.T))], STATE_SCHEMA.names)


def added_up(numbers: DataFrame) -> DataFrame:
    """The tasks' numbers summed. No task sends a row twice, so there is nothing to add up before
    the shuffle, and a few tasks suffice after it, whatever number the session gives a shuffle."""
    return numbers.repartition(SUM_TASKS, "chunk").groupBy("model", "kind", "chunk").agg(*[F.sum(c).alias(c) for c in SUMS])


def run_round(data: DataFrame, models: dict[str, tuple[Lens, dict, float]], batch: int, seed: int, epoch: int, train: bool = True) -> dict:
    """One Spark job over ``data``, the blocks of ``packed``, for all ``models``, each a lens, a state and a learning rate: the validation loss of the current weights and, with
    ``train``, one epoch of training from them.

    Returns for each model (next state or None, mean training loss or None, mean validation loss or None).
    Spark adds up the tasks' parameters, so the driver receives each model once.
    """
    bc = data.sparkSession.sparkContext.broadcast(models)
    out = data.mapInArrow(_epoch_fn(bc, batch, seed, epoch, train), STATE_SCHEMA)
    sums = added_up(out).toArrow().to_pandas()
    bc.unpersist()
    found = {key: some.sort_values("chunk")[SUMS].to_numpy() for key, some in sums.groupby(["model", "kind"])}

    def total(name: str, kind: str, size: int) -> np.ndarray:
        return found[name, kind].ravel()[:size] / 2.0 ** DIGITS[kind] if (name, kind) in found else np.zeros(size)

    results = {}
    for name, (_, state, _) in models.items():
        n_val, val_loss, n_train, train_loss, steps = total(name, "loss", 5)
        nxt = None
        if n_train:
            p, m, v = (total(name, kind, len(state["params"])) for kind in "pmv")
            nxt = dict(state, params=p, m=m, v=np.maximum(v, 0), t=int(state["t"]) + max(1, round(steps)))
        results[name] = nxt, train_loss / n_train if n_train else None, val_loss / n_val if n_val else None
    return results


def fresh_state(rows: int, seed: int, inputs: int = INPUTS, hidden: int = HIDDEN) -> dict:
    """What training starts from, for ``rows`` training examples in all."""
    flat = _flatten(init_weights(seed, inputs, hidden))
    return {"shapes": shapes(inputs, hidden), "params": flat, "m": np.zeros_like(flat), "v": np.zeros_like(flat), "t": 0, "rows": rows}


def train_side_by_side(data: DataFrame, lenses: dict[str, Lens], epochs: int = 50, batch: int = 64, lr: float = 1e-3, seed: int = 42, hidden: int = HIDDEN) -> dict:
    """Weights of one network for each lens, all trained over ``data`` in the same jobs.

    Each keeps the weights of its epoch with the lowest validation loss, or the last ones without
    validation examples. Lenses without training examples are left out. The learning rates follow
    the plateau rule one epoch late.
    """
    rows = data.agg(*[F.count_if(F.col(lens.split) == "train").alias(name) for name, lens in lenses.items()]).first()
    blocks = packed(data, lenses.values())
    models = {}
    for name, lens in lenses.items():
        if rows[name]:
            inputs = INPUTS if lens.inputs is None else len(lens.inputs)
            models[name] = lens, fresh_state(rows[name], seed, inputs, hidden), lr
    rates, best = {name: Plateau(lr) for name in models}, {name: (math.inf, None) for name in models}
    for epoch in range(1, epochs + 2 if models else 1):
        for name, (nxt, _, val_loss) in run_round(blocks, models, batch, seed, epoch, train=epoch <= epochs).items():
            lens, state, _ = models[name]
            if epoch > 1 and (val_loss is None or val_loss < best[name][0]):
                best[name] = math.inf if val_loss is None else val_loss, state["params"]
            if epoch > 1 and val_loss is not None:
                rates[name].step(val_loss)
            models[name] = lens, nxt or state, rates[name].lr
    blocks.unpersist()
    return {name: _unflatten(best[name][1], state["shapes"]) for name, (_, state, _) in models.items()}


def mean_loss(df: DataFrame, weights: dict[str, np.ndarray]) -> float | None:
    """Mean Huber loss of the network over ``df``'s rows."""
    from tickermood.operators.metrics import huber

    pred = predict(df, weights)
    r = pred.agg(F.avg(huber(F.col("prediction"), F.col("target").cast("double")))).first()
    return r[0]


class Plateau:
    """Halve the rate when the monitored loss has not improved by a relative
    ``threshold`` for more than ``patience`` epochs."""

    def __init__(self, lr: float, factor: float = 0.5, patience: int = 3, threshold: float = 1e-4):
        self.lr, self.factor, self.patience, self.threshold = lr, factor, patience, threshold
        self.best = math.inf
        self.bad = 0

    def may_change(self) -> bool:
        """Whether one more loss without progress halves the rate."""
        return self.bad >= self.patience

    def step(self, loss: float) -> None:
        if loss < self.best * (1 - self.threshold):
            self.best = loss
            self.bad = 0
        else:
            self.bad += 1
        if self.bad > self.patience:
            self.lr *= self.factor
            self.bad = 0


def train(train_df: DataFrame, val_df: DataFrame, epochs: int = 50, batch: int = 64, lr: float = 1e-3,
          seed: int = 42, inputs: int = INPUTS, hidden: int = HIDDEN):
    """Train from fresh weights; returns (best weights, per-epoch history rows).

    Each history row is (epoch, train_loss, val_loss, learning_rate, is_best);
    the kept weights are those of the first epoch with the lowest val_loss.

    Epoch e's job also measures the validation loss of epoch e-1's weights, so
    one job serves each epoch. Only where that loss can change the learning rate
    is it measured by a short job of its own before epoch e trains.
    """
    data = train_df.select("ticker", "date", "features", "target", F.lit("train").alias("split")).unionByName(
        val_df.select("ticker", "date", "features", "target", F.lit("val").alias("split")))
    state = fresh_state(train_df.count(), seed, inputs, hidden)
    shp, lens = state["shapes"], Lens()
    blocks = packed(data, [lens])

    def one_round(rate: float, train: bool = True):
        return run_round(blocks, {"": (lens, state, rate)}, batch, seed, epoch, train)[""]

    sched = Plateau(lr)
    history = []
    best_w, best_loss, best_epoch = None, math.inf, None
    pending = None  # (epoch, train_loss, lr used, weights) awaiting its validation loss

    def settle(val_loss: float) -> None:
        nonlocal best_w, best_loss, best_epoch
        e, tl, used, weights = pending
        if val_loss < best_loss:
            best_loss, best_epoch, best_w = val_loss, e, weights
        sched.step(val_loss)
        history.append((e, tl, val_loss, used))

    epoch = 1
    while epoch <= epochs:
        if pending is not None and sched.may_change():
            _, _, val_prev = one_round(sched.lr, train=False)
            settle(float(val_prev) if val_prev is not None else float("nan"))
            pending = None
        used = sched.lr
        nxt, train_loss, val_prev = one_round(used)
        if pending is not None:
            settle(float(val_prev) if val_prev is not None else float("nan"))
        pending = (epoch, float(train_loss), float(used), _unflatten(nxt["params"], shp))
        state = nxt
        epoch += 1
    _, _, val_last = one_round(sched.lr, train=False)
    settle(float(val_last) if val_last is not None else float("nan"))
    blocks.unpersist()
    rows = [(e, tl, vl, lr_, e == best_epoch) for e, tl, vl, lr_ in history]
    return best_w, rows
