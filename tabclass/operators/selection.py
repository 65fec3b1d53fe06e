"""Which rows and which features a model needs: twins with the same values, and forward selection."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.group_bayes import class_moments, fit_merged
from tabclass.session import scratch_path


def judge_twins(table: DataFrame, features: list[str], key: str = "module_id", label: str = "label") -> DataFrame:
    """The table with a verdict on each row, by the rows that agree with it in all features.

    ``contradiction``: such rows carry both labels; otherwise the smallest key is ``kept`` and
    the others are a ``repeat``.  Unknown values agree with each other only.  ``twin_id`` is
    the group's smallest key, ``n_twins`` its size and ``n_pos`` its rows of class 1.
    """
    # Within a struct, null equals null.
    values = F.struct(*[F.col(f).cast("double").alias(f) for f in features])
    groups = table.groupBy(values.alias("values")).agg(
        F.min(key).alias("twin_id"), F.count(F.lit(1)).alias("n_twins"), F.sum(label).cast("long").alias("n_pos"))
    verdict = (F.when((F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n_twins")), "contradiction")
               .when(F.col(key) == F.col("twin_id"), "kept").otherwise("repeat"))
    return table.withColumn("values", values).join(groups, "values").drop("values").withColumn("verdict", verdict)


def forward_selection(table: DataFrame, features: list[str], group_col: str = "system_id") -> DataFrame:
    """Forward selection for naive Bayes, judged by leaving out one group at a time.

    Each step adds the feature that gives the highest F1 of class 1 (ties: the earlier one);
    ``is_best`` marks the highest of all steps.  The features of naive Bayes speak
    independently, so one pass finds what each says about a row, by the model of all other
    groups; a step then only adds these numbers up.  Groups whose others lack a class are skipped.
    """
    spark = table.sparkSession
    moments = class_moments(table, [group_col], features)
    models = {g: fit_merged(int(g), moments[moments[group_col] != g], len(features)) for g in moments[group_col].unique()}
    shared = spark.sparkContext.broadcast({g: m for g, m in models.items() if m})
    says = [f"says_{i}" for i in range(len(features))]

    def weigh(batches):
        for batch in batches:
            for group, rows in batch.groupby(group_col):
                if group in shared.value:
                    model = shared.value[group]
                    found = pd.DataFrame(model.evidence(rows[features].to_numpy(dtype=float)), columns=says)
                    yield found.assign(label=rows["label"].to_numpy(), prior=model.log_prior[1] - model.log_prior[0])

    path = scratch_path(spark, "evidence")
    types = ", ".join(f"{c} double" for c in says) + ", label int, prior double"
    table.select(group_col, "label", *features).mapInPandas(weigh, types).write.parquet(path)
    weighed = spark.read.schema(types).parquet(path)

    total, left, steps = F.col("prior"), list(range(len(features))), []
    while left:
        hit = {i: total + F.col(says[i]) > 0 for i in left}
        found = weighed.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("pos"),
                            *[F.count_if(hit[i]).alias(f"p{i}") for i in left],
                            *[F.count_if(hit[i] & (F.col("label") == 1)).alias(f"tp{i}") for i in left]).first()
        f1 = {i: 2 * found[f"tp{i}"] / max(found[f"p{i}"] + found["pos"], 1) for i in left}
        best = max(left, key=lambda i: (f1[i], -i))
        tp, fp, fn = found[f"tp{best}"], found[f"p{best}"] - found[f"tp{best}"], found["pos"] - found[f"tp{best}"]
        steps.append((len(steps) + 1, features[best], found["n"] - tp - fp - fn, fp, fn, tp, float(f1[best])))
        total = total + F.col(says[best])
        left.remove(best)
    top = max(steps, key=lambda s: (s[-1], -s[0]))
    return spark.createDataFrame([(*s, s is top) for s in steps], "step int, feature string, tn long, fp long, fn long, "
                                                                  "tp long, f1 double, is_best boolean")
