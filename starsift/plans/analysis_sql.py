"""DuckDB reference queries for the non-random jobs in :mod:`starsift.plans.analysis`."""

from starsift.operators.reports import BOX_METRICS
from starsift.plans import shared_sql as shared
from starsift.plans.evaluation_sql import (
    CLASS_REPORT,
    CONFUSION_MATRIX,
    PREDICTION_ACCURACY,
)
from starsift.plans.shared_sql import unpivot_metrics, split_on_whitespace

_IS_MISCLASSIFIED = "coalesce(true_label <> pred_label, true)"
_WORD_COUNT = f"len({split_on_whitespace('review_text')})"

MISCLASSIFIED = f"""
    select audit_id, review_text, true_label, pred_label,
           coalesce(length(review_text), 0)::int as text_length, {_WORD_COUNT}::int as word_count
    from audited_reviews where {_IS_MISCLASSIFIED}"""

TRANSITIONS = """
    select true_label, pred_label, count(*) as reviews
    from audited_reviews where true_label <> pred_label group by all"""

TRANSITION_TABLE = f"""
    select true_label, {shared.count_by_sentiment("pred_label", "as_")},
           count(*) filter (pred_label not in {shared.SENTIMENT_LIST}) as as_other,
           count(*) as errors
    from audited_reviews where true_label <> pred_label group by true_label"""

ERROR_WORDS = f"""
    select word, count(*) as occurrences,
           (row_number() over (order by count(*) desc, word))::int as rank
    from (select unnest({split_on_whitespace(shared.lowercase("review_text"))}) as word
          from audited_reviews where {_IS_MISCLASSIFIED})
    group by word qualify rank <= 20"""

ERROR_PRONE_TERMS = f"""
    select term, rank, reviews, hits as errors, hits / reviews as error_rate, lower_bound
    from {shared.find_predictive_terms("audited_reviews", _IS_MISCLASSIFIED)}"""

ERROR_EXAMPLES = f"""
    select audit_id, true_label, pred_label, concat(left(review_text, 100), '...') as preview
    from audited_reviews where {_IS_MISCLASSIFIED} order by audit_id limit 5"""

ERROR_RATES = f"""
    select true_label,
           list_max([0] || list_filter(list_transform(range(31), lambda e: 1::bigint << e),
                                       lambda bound: bound <= words))::int as min_words,
           count(*) as reviews, count(*) filter ({_IS_MISCLASSIFIED}) as errors,
           errors / reviews as error_rate
    from (select *, {_WORD_COUNT} as words from audited_reviews where true_label is not null)
    group by 1, 2"""

LABEL_SHARES = """
    select pred_label, count(*) as reviews, 100 * reviews / sum(reviews) over () as "percent"
    from audited_reviews where pred_label is not null group by pred_label"""

DASHBOARD = f"""
    with class_rows as (select * from ({CLASS_REPORT}) where kind = 'class'),
    box_rows as (select * from {shared.box_stats("audited_reviews", "true_label", _WORD_COUNT)}),
    shares as ({LABEL_SHARES}),
    overall as ({PREDICTION_ACCURACY})
    {unpivot_metrics("overall", "accuracy", "'all'", ["accuracy"])}
    union all {unpivot_metrics("class_rows", "report", "label", ["precision", "recall", "f1", "support"])}
    union all {unpivot_metrics("shares", "distribution", "pred_label", ["reviews", "percent"])}
    union all {unpivot_metrics("box_rows", "word_count", "true_label", BOX_METRICS)}
    union all select 'confusion', true_label, pred_label, reviews from ({CONFUSION_MATRIX})
    union all
    select 'words', pred_label, word, weight
    from {shared.term_frequencies("audited_reviews", "pred_label", "review_text")}"""
