"""Split historical data into delivery batches by arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit


def delivery_number(df: DataFrame, arrival: Column, n_deliveries: int) -> Column:
    """Assign numeric `arrival` values to `n_deliveries` equal-width buckets, numbered from 0."""
    first, last = df.agg(F.min(arrival), F.max(arrival)).first()
    if first == last:
        return lit(0)
    bucket = floor(
        (arrival.cast("double") - float(first)) * (n_deliveries / (last - first))
    )
    return least(bucket, lit(n_deliveries - 1))
