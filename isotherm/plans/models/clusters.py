"""Climate types: stations clustered by their twelve monthly means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    expr,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from isotherm.operators.states import compute_station_means

Centres = list[list[float]]

_MONTHS = range(12)

# Clusters are settled once no more than this share of stations is nearer to another centre.
_MAX_MISPLACED = 0.001

# A profile this close to a centre is that centre, up to floating-point error.
_PROFILE_TOLERANCE = 1e-9


def profiles(readings: DataFrame) -> DataFrame:
    """Return the ``profile``, January to December, of every station that has all twelve months."""
    months = sort_array(collect_list(struct("month", "mean_temp")))
    return (
        compute_station_means(readings, ["month"])
        .groupBy("station_id")
        .agg(
            months["mean_temp"].alias("profile"), avg("mean_temp").alias("annual_temp")
        )
        .where(size("profile") == len(_MONTHS))
    )


def cluster(stations: DataFrame, count: int = 6, seed: int = 0) -> DataFrame:
    """Add each profile's ``cluster_id``, from 1 for the coldest, its ``centre`` and ``distance``.

    K-means proposes the clusters. It may leave one empty or stop early, so Lloyd's steps follow
    until no cluster is empty and every centre is the mean of members that are nearest to it.
    """
    count = stations.select("profile").distinct().limit(count).count()
    centres = means = [[0.0] * len(_MONTHS)]
    if count > 1:
        # Each initial step finds another centre, even where a few outliers take all the weight.
        kmeans = KMeans(k=count, initSteps=count, maxIter=100, seed=seed)
        proposal = kmeans.fit(
            stations.select(array_to_vector("profile").alias("features"))
        )
        centres = [centre.tolist() for centre in proposal.clusterCenters()]
    if count > 0:
        centres, means = refine_centres(stations, centres, count)

    by_warmth = sorted(means, key=lambda mean: (sum(mean), mean))
    ids = lit([by_warmth.index(mean) + 1 for mean in means])
    return (
        _with_nearest_centre(stations, centres, "cluster")
        .withColumn("cluster_id", get(ids, "cluster"))
        .withColumn("centre", get(_centres_to_literal(means), "cluster"))
        .withColumn("distance", _euclidean_distance("centre"))
        .drop("cluster")
    )


def refine_centres(
    stations: DataFrame, centres: Centres, count: int
) -> tuple[Centres, Centres]:
    """Improve centres, and return them with the mean of the profiles nearest to each."""
    mean = array(*(avg(col("profile")[month]) for month in _MONTHS))
    while True:
        members = _with_nearest_centre(stations, centres, "cluster")
        members = members.withColumn(
            "centre", get(_centres_to_literal(centres), "cluster")
        )
        farthest = F.max(
            struct(_euclidean_distance("centre").alias("distance"), "profile")
        )
        summary = members.groupBy("cluster").agg(
            mean.alias("mean"), farthest.alias("farthest")
        )
        clusters = sorted(summary.collect())
        means = [row.mean for row in clusters]
        outsider = max(row.farthest for row in clusters)

        if len(means) < count and outsider.distance > _PROFILE_TOLERANCE:
            centres = [centres[row.cluster] for row in clusters] + [outsider.profile]
            continue
        if len(means) == len(centres):
            misplaced = avg((col("better") != col("cluster")).cast("int"))
            if (
                _with_nearest_centre(members, means, "better").agg(misplaced).first()[0]
                <= _MAX_MISPLACED
            ):
                return centres, means
        centres = means


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's ``centre`` and number of ``stations``."""
    return clustered.groupBy("cluster_id", "centre").agg(F.count("*").alias("stations"))


def _centres_to_literal(centres: Centres) -> Column:
    rows = (
        f"array({', '.join(f'{value!r}d' for value in centre)})" for centre in centres
    )
    return expr(f"array({', '.join(rows)})")


def _euclidean_distance(centre: str) -> Column:
    return sqrt(
        expr(" + ".join(f"pow(profile[{m}] - {centre}[{m}], 2)" for m in _MONTHS))
    )


def _with_nearest_centre(stations: DataFrame, centres: Centres, name: str) -> DataFrame:
    """Add the index of each profile's nearest centre."""
    distances = array(
        *(_euclidean_distance(f"centres[{index}]") for index in range(len(centres)))
    )
    return (
        stations.withColumn("centres", _centres_to_literal(centres))
        .withColumn("distances", distances)
        .withColumn(
            name, expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .drop("centres", "distances")
    )
