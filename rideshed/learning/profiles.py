"""Cluster meshblocks by the speed and reliability of their access."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.analysis.access import Access
from rideshed.execution import checkpoint
from rideshed.sources.csv_files import write_report

LATTICE_PARTITIONS = 4
SEED = 1


def access_profiles(access: Access) -> DataFrame:
    """Compute each meshblock's minimum and mean travel time to any centre over its ``n_departures`` served slots."""
    times = access.fastest("meshblock_id", "slot").groupBy("meshblock_id")
    # Sum in sorted order so the floating-point mean is bit-for-bit reproducible across runs.
    return times.agg(
        F.sort_array(F.collect_list("total_minutes")).alias("times")
    ).selectExpr(
        "meshblock_id",
        "times[0] AS min_time",
        "aggregate(times, 0D, (sum, time) -> sum + time) / size(times) AS mean_time",
        "bigint(size(times)) AS n_departures",
    )


def cluster_access_profiles(
    access: Access, output_folder: str, n_clusters: int = 5, lattice_steps: int = 60
) -> DataFrame:
    """Assign each profile a ``cluster_id`` using k-means, and write cluster means and sizes to ``clusters``.

    The departure count is scaled to the travel time range. Centroids are fitted on all profiles, quantized to
    ``lattice_steps`` steps per axis (half a minute by default). The lattice has a bounded size and fixed
    partitioning, so iterations are cheap and the clusters are deterministic. The unquantized profiles are then
    assigned to their nearest centroid. Cluster ids are ordered by ascending mean time.
    """
    scale = access.threshold_minutes
    step = access.threshold_minutes / lattice_steps
    features = F.array(
        "min_time", "mean_time", F.col("n_departures") * scale / access.period.n_slots
    )
    profiles = checkpoint(access_profiles(access))
    cluster_id = F.lit(0)
    if profiles.rows:
        lattice = checkpoint(
            profiles.frame.groupBy(
                F.transform(features, lambda value: F.round(value / step) * step).alias(
                    "corner"
                )
            )
            .count()
            .repartition(LATTICE_PARTITIONS, "corner")
            .sortWithinPartitions("corner")
            .select(array_to_vector(F.col("corner")).alias("features"), "count")
        )
        model = KMeans(k=n_clusters, weightCol="count", seed=SEED, tol=step / 20).fit(
            lattice.frame
        )
        centroids = sorted(
            (c.round(6).tolist() for c in model.clusterCenters()), key=lambda c: c[1]
        )
        distances = F.array(
            *(
                sum((features[axis] - value) ** 2 for axis, value in enumerate(c))
                for c in centroids
            )
        )
        cluster_id = (F.array_position(distances, F.array_min(distances)) - 1).cast(
            "int"
        )

    clustered = profiles.frame.withColumn("cluster_id", cluster_id)
    mean_exprs = (
        F.avg(name).alias(name) for name in ("min_time", "mean_time", "n_departures")
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_meshblocks"), *mean_exprs
    )
    write_report(cluster_stats, output_folder, "clusters", ["cluster_id"])
    return clustered
