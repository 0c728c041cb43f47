"""k-means with quality guarantees, run as iterative Spark aggregations that each return k rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    floor,
    from_json,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    var_pop,
    when,
)

from marketlens.functions.columns import varies
from marketlens.operators.ordered import with_position

Centres = list[list[float]]

_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 300


def assign_clusters(points: DataFrame, features: Sequence[str], k: int) -> Column:
    """Return each point's cluster id, numbered from 1 by the mean of the first feature.

    Centres are initialised from the best split into k equal-sized groups along one feature, and no
    iteration increases the within-cluster sum of squares. An empty cluster is reseeded at the
    farthest point, so there are fewer than k clusters only with fewer than k distinct points.
    Iteration stops when 99.5 percent of points are nearest to their own cluster's mean.
    """
    prev_centres, centres = None, _init_centres(points, features, k)
    for _ in range(_MAX_ITERATIONS):
        cluster_id = _nearest_centre(features, centres)
        distance_and_point = struct(
            array_min(_squared_distances(features, centres)), array(*features)
        )
        cluster_stats = sorted(
            points.groupBy(cluster_id.alias("number"))
            .agg(
                count("*").alias("size"),
                count_if(
                    cluster_id != _nearest_centre(features, prev_centres or centres)
                ).alias("moved"),
                array(*map(avg, features)).alias("mean"),
                when(
                    greatest(lit(False), *map(varies, features)),
                    F.max(distance_and_point),
                ),
            )
            .collect()
        )
        farthest_points = [row[-1] for row in cluster_stats if row[-1]]
        means = [row.mean for row in cluster_stats]
        reassignment_rate = sum(row.moved for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if len(cluster_stats) < k and farthest_points:
            prev_centres, centres = None, [*means, max(farthest_points)[1]]
        elif (
            prev_centres
            and len(prev_centres) == len(centres)
            and reassignment_rate <= _CONVERGENCE_TOLERANCE
        ):
            ranks = [sorted(centres).index(centre) + 1 for centre in centres]
            return element_at(lit(ranks), _nearest_centre(features, prev_centres))
        else:
            prev_centres, centres = centres, means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def _squared_distances(features: Sequence[str], centres: Centres) -> Column:
    # Pass the centres as data instead of inlining them, so Spark compiles the loop's plan once.
    return transform(
        from_json(lit(str(centres)), "array<array<double>>"),
        lambda centre: sum(
            (col(name) - centre[i]) ** 2 for i, name in enumerate(features)
        ),
    )


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    distances = _squared_distances(features, centres)
    return array_position(distances, array_min(distances)).cast("int")


def _init_centres(points: DataFrame, features: Sequence[str], k: int) -> Centres:
    exploded = points.select(
        *features, posexplode(array(*features)).alias("axis", "value")
    )
    groups = (
        with_position(exploded, ["axis"], ["value", *features])
        .groupBy(
            "axis", floor((col("position") - 1) * k / points.count()).alias("part")
        )
        .agg(
            array(*map(avg, features)).alias("mean"),
            (count("*") * sum(map(var_pop, features))).alias("scatter"),
        )
        .collect()
    )
    splits = (
        [row for row in sorted(groups) if row.axis == axis]
        for axis in range(len(features))
    )
    return [
        row.mean
        for row in min(splits, key=lambda split: sum(row.scatter for row in split))
    ]
