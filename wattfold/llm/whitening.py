"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The mean and covariance are computed in two full passes. Each task sums the outer products of its
centred vectors into one matrix, so no vectors are shuffled and only the aggregated matrix is collected.
Its leading eigenvectors are computed on the driver by :mod:`wattfold.llm.spectrum`.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattfold.llm.spectrum import Spectrum
from wattfold.llm.workers import prepare_workers
from wattfold.sources.files import Folder

# Limits the collected covariance matrix and the broadcast projection matrix to 512 MB each.
MAX_DIMENSIONS = 8192
# Variance below this fraction of the maximum possible variance is rounding noise, which whitening would amplify.
MIN_VARIANCE = 1e-10
# A saved model's components table and moments file. The file is written last and acts as a success marker.
COMPONENTS_TABLE = "components"
MOMENTS_FILE = "moments.json"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, applicable to any vectors of the same dimension."""

    # Count, mean and sums of the training vectors. Sums are exact for integers and None on overflow.
    count: int
    mean: np.ndarray
    sums: list[int | float | None]
    # Variances in descending order, the components (columns of ``axes``) and their explained variance ratios.
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new directory. Refitting would give axes inconsistent with earlier output."""
        components = {
            "component": np.arange(1, len(self.variances) + 1),
            "variance": self.variances,
            "explained": self.explained,
            "axis": pa.array(list(self.axes.T), pa.list_(pa.float64())),
        }
        spark.createDataFrame(pa.table(components)).write.parquet(
            f"{path}/{COMPONENTS_TABLE}"
        )
        moments = {"count": self.count, "mean": self.mean.tolist(), "sums": self.sums}
        Folder(spark, path).create_text(
            MOMENTS_FILE, json.dumps(moments, default=float)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        if not (model_dir := Folder(spark, path)).has(MOMENTS_FILE):
            raise FileNotFoundError(f"{path} holds no complete whitening")
        moments = json.loads(model_dir.read_text(MOMENTS_FILE))
        components = (
            spark.read.parquet(f"{path}/{COMPONENTS_TABLE}")
            .toArrow()
            .sort_by("component")
        )
        mean, variances, explained = map(
            np.array, (moments["mean"], components["variance"], components["explained"])
        )
        axes = (
            np.array(pc.list_flatten(components["axis"]))
            .reshape(len(components), len(mean))
            .T.copy()
        )
        return cls(moments["count"], mean, moments["sums"], variances, axes, explained)

    def whiten(self, spark: SparkSession, vector: Column | str = "embedding") -> Column:
        """Whiten a vector column. Return null for null vectors, mismatched dimensions or null/non-finite elements."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(
            (self.mean, self.axes / np.sqrt(self.variances))
        )

        @F.arrow_udf("array<double>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            is_valid, matrix = _as_matrix(vectors, len(mean))
            offsets = np.append(0, np.cumsum(is_valid) * projection.shape[1])
            return pa.ListArray.from_arrays(
                offsets,
                ((matrix - mean) @ projection).ravel(),
                mask=pa.array(~is_valid),
            )

        return whiten_vectors(vector)

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the covariance of all whitened vectors and the identity.

        On the training data this is rounding error. On other data it measures drift.
        """
        whitened = vectors.select(
            self.whiten(vectors.sparkSession, column).alias("whitened")
        )
        cov_matrix = covariance(whitened, np.zeros_like(self.variances))
        return float(np.abs(cov_matrix - np.eye(len(cov_matrix))).max(initial=0))


def fit_whitening(
    df: DataFrame, column: str = "embedding", *, components: int = 32
) -> Whitening:
    """Fit up to ``components`` principal components to a column of numeric arrays. Other columns are ignored.

    Vectors that are null, empty or contain null or non-finite elements are excluded. If dimensions differ,
    the most common one is used, with ties going to the largest. Rows are not deduplicated. Zero-variance
    directions cannot be whitened, so rank-deficient input yields fewer components and empty input
    yields none. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    vectors = df.select(F.col(column).alias("vector"))
    count, mean, sums = _first_moments(vectors)
    cov_matrix = covariance(vectors, mean)
    if not np.isfinite(cov_matrix).all():
        raise ValueError(
            "the covariance of these vectors is beyond the range of doubles"
        )
    spectrum = Spectrum(cov_matrix)
    noise_floor = max(MIN_VARIANCE * spectrum.bound, np.sum(np.spacing(mean) ** 2))
    variances, axes = spectrum.leading(
        min(components, spectrum.count_above(noise_floor))
    )
    return Whitening(
        count, mean, sums, variances, axes, variances / np.trace(cov_matrix)
    )


def covariance(vectors: DataFrame, approx_mean: np.ndarray) -> np.ndarray:
    """Compute the population covariance of the valid vectors in a single-column DataFrame; zero if there are none.

    Vectors are centred on ``approx_mean`` before multiplication, and the result is corrected for the residual mean.
    """
    prepare_workers(vectors.sparkSession)
    width = len(approx_mean) + 1
    partial_sums = vectors.mapInArrow(
        partial(_sum_outer_products, centre=approx_mean), "cell long, product double"
    )
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    products, (rows, columns) = np.zeros((width, width)), np.divmod(
        totals["cell"].to_numpy(), width
    )
    products[rows, columns] = products[columns, rows] = totals["product"].to_numpy()
    moments = products / max(products[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def _first_moments(vectors: DataFrame) -> tuple[int, np.ndarray, list]:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    exploded = F.posexplode(F.when(is_finite, F.col("vector"))).alias("place", "entry")
    elements = vectors.withColumn("length", F.size("vector")).select("length", exploded)
    agg_exprs = F.count("*"), F.avg(F.col("entry").cast("double")), F.try_sum("entry")
    moments = (
        elements.groupBy("length", "place")
        .agg(*agg_exprs)
        .toDF("length", "place", "vectors", "mean", "sum")
    )
    ranked = moments.orderBy(F.desc("vectors"), F.desc("length"), "place").take(
        MAX_DIMENSIONS
    )
    if not ranked:
        return 0, np.zeros(0), []
    if ranked[0].length > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} entries")
    dim_stats = ranked[: ranked[0].length]
    return (
        dim_stats[0].vectors,
        np.array([row.mean for row in dim_stats]),
        [row.sum for row in dim_stats],
    )


def _sum_outer_products(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's centred vectors. Appending a 1 to each also gives the sums and count."""
    products = np.zeros((len(centre) + 1,) * 2)
    for batch in batches:
        matrix = _as_matrix(batch.column(0), len(centre))[1]
        centred = np.column_stack([matrix - centre, np.ones(len(matrix))])
        products += centred.T @ centred
    indices = np.flatnonzero(np.triu(products))
    yield from pa.table(
        {"cell": indices, "product": products.ravel()[indices]}
    ).to_batches(max_chunksize=1 << 18)


def _as_matrix(vectors: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the all-finite vectors of length ``dim`` and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    values = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = values.reshape(np.count_nonzero(is_valid), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid.nonzero()] = is_finite
    return is_valid, matrix[is_finite]
