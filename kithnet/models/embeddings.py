"""Low-dimensional node embeddings that capture graph proximity between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, shiftright

from kithnet.functions.hashing import SEED
from kithnet.graph.edges import linked, with_self_loops
from kithnet.operators.skew import task_count
from kithnet.sources.scratch import iterate, materialize, row_count

# Fixed-point scale factor. Coordinates lie in [-1, 1] and are quantized to 48 bits for the shuffle.
_UNIT = (1 << 47) - 1


def embed_accounts(
    edges: DataFrame, dimensions: int = 32, steps: int = 4, seed: int = SEED
) -> DataFrame:
    """Compute each account's `degree` and unit-length `embedding` from an undirected edge list without self-loops.

    Each account starts with a random vector, which is repeatedly averaged with those of its neighbours. The result
    is a random projection of the endpoint distribution of a short random walk (Chen et al., 2019). Unlike
    skip-gram training, this never collects all vectors on one machine. Initial vectors are generated on the
    receiving side, so the first step shuffles only ids.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    edges = materialize(edges)
    random_init = [
        f"double(xxhash64('{seed}:{dim}', src)) / pow(2, 63) AS {dim}"
        for dim in dim_cols
    ]
    agg_exprs = [
        expr("count(*) - 1 AS degree"),
        *(expr(f"sum({dim}) / count(*) AS {dim}") for dim in dim_cols),
    ]
    quantized = [expr(f"bigint(rint({dim} * {_UNIT}))") for dim in dim_cols]
    high_bits = array(
        *(shiftright(value, 16).cast("int") for value in quantized)
    ).alias("high")
    low_bits = array(
        *((value.bitwiseAND(65535) - 32768).cast("short") for value in quantized)
    ).alias("low")
    dequantized = [
        f"(high[{i}] * 65536L + low[{i}] + 32768) / {_UNIT} AS {dim}"
        for i, dim in enumerate(dim_cols)
    ]
    with linked(with_self_loops(edges), cost=dimensions) as graph:
        num_tasks = task_count(edges.sparkSession, row_count(graph.edges))

        def aggregate_messages(
            messages: DataFrame, coordinate_exprs: list[str]
        ) -> DataFrame:
            gathered = graph.hubs.gather(messages, "dst", "src", num_tasks)
            return (
                gathered.selectExpr("dst AS user_id", *coordinate_exprs)
                .groupBy("user_id")
                .agg(*agg_exprs)
            )

        def propagate(vectors: DataFrame) -> DataFrame:
            messages = graph.send(vectors.select("user_id", high_bits, low_bits))
            return aggregate_messages(
                messages.select("src", "dst", "high", "low"), dequantized
            )

        vectors = iterate(
            aggregate_messages(graph.edges, random_init), propagate, steps - 1
        )
    return (
        vectors.select("user_id", "degree", array(*dim_cols).alias("vector"))
        .withColumn(
            "length", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr(
            "user_id", "degree", "transform(vector, x -> x / length) AS embedding"
        )
    )
