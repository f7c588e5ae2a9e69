"""Cardiac drift: the rise of heart rate over a run that its speed does not explain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.dates import time_bucket
from pacelake.operators.runs import has_heart_rate, is_striding
from pacelake.schemas import RUN_KEY

SECONDS_PER_HOUR = 3600

# Above this squared correlation of speed and time, their effects cannot be told apart.
COLLINEARITY_THRESHOLD = 0.999999

# The sums of products around the means that the fit needs.
_CROSS_PRODUCTS = {
    "speed_speed": ("speed", "speed"),
    "time_time": ("time", "time"),
    "speed_time": ("speed", "time"),
    "speed_pulse": ("speed", "pulse"),
    "time_pulse": ("time", "pulse"),
}


def cardiac_drift(samples: DataFrame) -> DataFrame:
    """Per run, c in the least-squares fit heart_rate = a + b * speed + c * hours over its striding pulse samples.

    If the speed never changes, its term is left out. The drift is null if no time passes, or if the speed follows
    the time.
    """
    speed_speed, time_time, speed_time, speed_pulse, time_pulse = map(
        F.col, _CROSS_PRODUCTS
    )
    separable = speed_time**2 <= COLLINEARITY_THRESHOLD * speed_speed * time_time
    partial = F.try_divide(
        speed_speed * time_pulse - speed_time * speed_pulse,
        speed_speed * time_time - speed_time**2,
    )
    slope = F.when(~F.col("speed_varies"), F.try_divide(time_pulse, time_time)).when(
        separable, partial
    )
    drift = F.when(F.col("time_passes"), F.round(SECONDS_PER_HOUR * slope, 6)).alias(
        "drift_bpm_per_hour"
    )
    runs = _pooled_moments(samples.where(is_striding() & has_heart_rate()))
    return runs.select(*RUN_KEY, "run_date", "sample_count", "avg_hr", drift)


def _pooled_moments(samples: DataFrame) -> DataFrame:
    """Moments are taken per clock hour and then pooled. Times stay small, and so precise, without a second scan."""
    seconds_in_hour = 60 * F.minute("ts") + F.extract(F.lit("second"), "ts").cast(
        "double"
    )
    terms = {
        "speed": F.col("enhanced_speed"),
        "time": seconds_in_hour,
        "pulse": F.col("heart_rate"),
    }
    hours = samples.groupBy(
        *RUN_KEY, time_bucket("ts", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        F.count("*").alias("samples"),
        *(
            end(name).alias(f"{end.__name__}_{name}")
            for name in ("ts", "enhanced_speed")
            for end in (F.min, F.max)
        ),
        *(F.avg(term).alias(name) for name, term in terms.items()),
        *(
            F.covar_pop(terms[one], terms[other]).alias(name)
            for name, (one, other) in _CROSS_PRODUCTS.items()
        ),
    )

    run = Window.partitionBy(RUN_KEY)
    weight = F.col("samples")
    timed = hours.withColumn(
        "time",
        F.col("time") + SECONDS_PER_HOUR * (F.col("hour") - F.min("hour").over(run)),
    )
    means = {
        name: F.sum(weight * F.col(name)).over(run) / F.sum(weight).over(run)
        for name in terms
    }
    centred = timed.withColumns(
        {f"{name}_offset": F.col(name) - mean for name, mean in means.items()}
    )

    def pooled(name: str, one: str, other: str) -> Column:
        return F.sum(
            weight * (F.col(name) + F.col(f"{one}_offset") * F.col(f"{other}_offset"))
        ).alias(name)

    return centred.groupBy(RUN_KEY).agg(
        F.min("min_ts").alias("run_date"),
        F.sum(weight).alias("sample_count"),
        (F.sum(weight * F.col("pulse")) / F.sum(weight)).alias("avg_hr"),
        (F.min("min_ts") < F.max("max_ts")).alias("time_passes"),
        (F.min("min_enhanced_speed") < F.max("max_enhanced_speed")).alias(
            "speed_varies"
        ),
        *(pooled(name, *pair) for name, pair in _CROSS_PRODUCTS.items()),
    )
