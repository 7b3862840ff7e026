import math
import random

from pyspark.sql import functions as F
from gearwatch.plans import exploration


def _lower_quantile(values, q):
    vals = sorted(values)
    k = max(1, math.ceil(q * len(vals) - 1e-9))
    return vals[k - 1]


def test_approximate_profile_is_within_bounds(spark, sf_mid):
    exact = {r["column_name"]: r for r in exploration.profile_numeric(spark, sf_mid).collect()}
    approx = {r["column_name"]: r for r in exploration.profile_numeric_approx(spark, sf_mid).collect()}
    df = exploration.ml_rows(spark, sf_mid)
    for name, e in exact.items():
        a = approx[name]
        for k in ("n_values", "n_nulls", "n_nans", "n_zeros", "min_value", "max_value"):
            assert a[k] == e[k]
        assert abs(a["mean"] - e["mean"]) < 1e-9 and abs(a["stddev"] - e["stddev"]) < 1e-9
        assert abs(a["n_distinct"] - e["n_distinct"]) <= 0.1 * e["n_distinct"]
        vals = sorted(r[0] for r in df.select(name).where(F.col(name).isNotNull() & ~F.isnan(name)).collect())
        m = len(vals)
        for key, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            exact_rank = max(1, math.ceil(q * m - 1e-9))
            ranks = [i + 1 for i, v in enumerate(vals) if v == a[key]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * m
