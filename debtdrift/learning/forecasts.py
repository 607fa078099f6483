"""Forecast credit risk and EBITDA from each company's quarterly history.

The train/test split is by time, so no outcome after the cut-off leaks into training. Features are
independent of company size and clipped, because one mis-scaled fact would otherwise dominate a fit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtdrift.functions.arrays import sorted_median
from debtdrift.functions.windows import company_window_sql, lag_sql
from debtdrift.operators.periods import PERIOD_DAYS, duration_matches_sql
from debtdrift.operators.ratios import HAS_BOTH_RATIOS, RISK_THRESHOLDS, risk_level
from debtdrift.sources.scratch import materialize

# Light L2 regularisation keeps fits well-defined with collinear features or separable classes.
RIDGE_PENALTY = 1e-3
# A quarter's relative deviation from the company's baseline is clipped to this magnitude.
MAX_RELATIVE_MOVE = 0.2


def high_risk_forecast(ratios: DataFrame, cut_off: date) -> DataFrame:
    """Predict the ``probability`` of high risk one year ahead for each quarter with both ratios.

    Fits a logistic regression on the company's log distance from the high-risk thresholds: its
    current value, and its median and change over the last five quarters.
    """
    max_leverage, min_coverage = RISK_THRESHOLDS["High"]
    min_days, max_days = PERIOD_DAYS[12]
    next_year_window = (
        "over (partition by cik order by unix_date(period_end)"
        f" range between {min_days} following and {max_days} following)"
    )
    trailing_window = f"over ({company_window_sql()} rows 4 preceding)"
    quarters = ratios.where(HAS_BOTH_RATIOS).withColumns(
        {
            "is_high": (
                risk_level("debt_to_ebitda", "interest_coverage") == "High"
            ).cast("bigint"),
            "strain": F.expr(
                f"ln(greatest(debt_to_ebitda / {max_leverage}, {min_coverage} / interest_coverage))"
            ),
        }
    )
    windowed = quarters.selectExpr(
        "*",
        f"first(period_end) {next_year_window} as outcome_date",
        f"first(is_high) {next_year_window} as label",
        f"strain - first(strain) {trailing_window} as change",
        f"sort_array(collect_list(strain) {trailing_window}) as recent",
    )
    split_sql = f"""case when outcome_date <= date'{cut_off}' then 'train'
        when label is not null and period_end >= date'{cut_off}' then 'test' else 'score' end"""
    features = [F.col("strain"), F.col("change"), sorted_median("recent")]
    examples = materialize(
        windowed.withColumns(
            {
                "split": F.expr(split_sql),
                "inputs": F.array(*(_clip(feature, 1.0) for feature in features)),
            }
        ).select("quarter_id", "cik", "period_end", "split", "label", "inputs")
    )

    train = _select_training_rows(examples, "label")
    row_count, positive_count = train.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < positive_count < row_count:
        model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4).fit(
            train
        )
        probability = 1 / (
            1 + F.exp(-_linear_prediction(model.intercept, model.coefficients))
        )
    else:
        probability = F.lit((positive_count + 1) / (row_count + 2))
    return examples.withColumn("probability", probability).drop("inputs")


def ebitda_forecast(ratios: DataFrame, cut_off: date) -> DataFrame:
    """Return ``predicted`` next-quarter EBITDA for each quarter with positive trailing EBITDA.

    The baseline (``level``) is the median of the last four quarters. A linear regression predicts
    the next deviation from that baseline from recent ones, capturing growth and seasonality.
    """
    lag_exprs = ["ebitda", *(lag_sql("ebitda", offset) for offset in range(1, 5))]
    is_next_quarter = duration_matches_sql("datediff(next_date, period_end)", 3)
    quarters = (
        ratios.selectExpr(
            "*",
            f"array({', '.join(lag_exprs)}) as past",
            f"{lag_sql('period_end', -1)} as next_date",
            f"{lag_sql('ebitda', -1)} as next_ebitda",
        )
        .where("ttm_ebitda > 0")
        .selectExpr(
            "*",
            "sort_array(array_compact(slice(past, 1, 4))) as last_year",
            f"if({is_next_quarter}, next_ebitda, null) as actual",
        )
        .withColumn("level", sorted_median("last_year"))
        .withColumn("scale", F.expr("if(level > 0, level, ttm_ebitda / 4)"))
    )

    def relative_deviation(amount_sql: str) -> Column:
        return _clip(
            F.expr(f"(ifnull({amount_sql}, level) - level) / scale"), MAX_RELATIVE_MOVE
        )

    split_sql = f"if(actual is null, 'score', if(next_date <= date'{cut_off}', 'train', 'test'))"
    output_columns = ("quarter_id", "cik", "period_end", "split", "actual")
    examples = materialize(
        quarters.withColumns(
            {
                "split": F.expr(split_sql),
                "inputs": F.array(
                    *(relative_deviation(f"past[{i}]") for i in range(len(lag_exprs)))
                ),
                "next_move": relative_deviation("actual"),
            }
        ).select(*output_columns, "level", "scale", "inputs", "next_move")
    )

    train = _select_training_rows(examples, "next_move")
    mean_deviation, features_vary = train.selectExpr(
        "avg(label)", "min(inputs) < max(inputs)"
    ).first()
    expected_deviation = F.lit(mean_deviation or 0.0)
    if features_vary:
        model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train)
        expected_deviation = _linear_prediction(model.intercept, model.coefficients)
    predicted = F.col("level") + F.col("scale") * expected_deviation
    return examples.select(*output_columns, predicted.alias("predicted"))


def _clip(value: Column, bound: float) -> Column:
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), value))


def _select_training_rows(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.where("split = 'train'").select(
        "inputs",
        array_to_vector(F.col("inputs")).alias("features"),
        F.col(label_col).alias("label"),
    )


def _linear_prediction(intercept: float, weights: Sequence[float]) -> Column:
    """Express a fitted linear model as a native column expression over ``inputs``."""
    terms = (F.col("inputs")[i] * float(weight) for i, weight in enumerate(weights))
    return sum(terms, F.lit(intercept))
