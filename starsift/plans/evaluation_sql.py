"""DuckDB reference queries for the closed-form jobs in :mod:`starsift.plans.evaluation`."""

from starsift.functions.rules import RULE_PHRASES
from starsift.plans import shared_sql as shared
from starsift.plans.scoring_sql import BLENDED_SCORES, DECIDED_LABELS
from starsift.plans.shared_sql import SENTIMENT_LIST


def _class_report(table: str) -> str:
    return f"""
    with judged as materialized (
        select true_label, pred_label from {table}
        where true_label is not null and pred_label is not null),
    counts as (
        select label, count(*) filter (true_label = label) as support,
               count(*) filter (pred_label = label) as predicted,
               count(*) filter (true_label = pred_label) as hits
        from (select *, unnest(list_distinct([true_label, pred_label])) as label from judged)
        group by label),
    classes as (
        select label, support, hits, hits / greatest(predicted, 1) as p,
               hits / greatest(support, 1) as r, if(hits = 0, 0, 2 * p * r / (p + r)) as f
        from counts)
    select 'class' as kind, label, p as "precision", r as recall, f as f1, support from classes
    union all
    select unnest(['macro_avg', 'weighted_avg', 'accuracy']), 'all',
           unnest([avg(p), sum(p * support) / sum(support), sum(hits) / sum(support)]),
           unnest([avg(r), sum(r * support) / sum(support), sum(hits) / sum(support)]),
           unnest([avg(f), sum(f * support) / sum(support), sum(hits) / sum(support)]),
           sum(support)::bigint
    from classes having count(*) > 0"""


_LABELLED_PREDICTIONS = f"""(
    select *, case true_label when 'negative' then negative_score when 'neutral' then neutral_score
                              when 'positive' then positive_score end as true_score
    from ({DECIDED_LABELS}) join audited_reviews using (audit_id)
    where true_score is not null)"""

# Reviews with a valid true sentiment, joined to the sequence ("s") and forest ("f") predictions.
_SCORED_BY_BOTH = f"""(
    with decided as materialized ({DECIDED_LABELS})
    select a.audit_id, true_label, rule_label, s, f
    from {shared.with_rule_labels("audited_reviews")} a
         join decided s on s.audit_id = a.audit_id and s.model_name = 'sequence'
         join decided f on f.audit_id = a.audit_id and f.model_name = 'forest'
    where true_label in {SENTIMENT_LIST})"""

_PERCENTS = "(select range::int as pct from range(0, 101, 5))"

PREDICTION_ACCURACY = """
    select count(*) as reviews, count(*) filter (true_label = pred_label) as correct,
           correct / nullif(reviews, 0) as accuracy
    from audited_reviews"""

CLASS_REPORT = _class_report("audited_reviews")

CONFUSION_MATRIX = """
    with cells as (
        select true_label, pred_label, count(*) as n from audited_reviews
        where true_label is not null and pred_label is not null group by all),
    axis as (
        select list_sort(list_distinct(list(true_label) || list(pred_label))) as labels from cells)
    select true_label, pred_label, list_position(labels, true_label) - 1 as true_index,
           list_position(labels, pred_label) - 1 as pred_index, coalesce(n, 0) as reviews
    from (select *, unnest(labels) as pred_label
          from (select labels, unnest(labels) as true_label from axis))
         left join cells using (true_label, pred_label)"""

MODEL_METRICS = f"""
    select model_name, count(*) as reviews,
           avg(-ln(least(greatest(true_score, 0.0000001), 0.9999999))) as loss,
           avg((sentiment = true_label)::int) as accuracy,
           count(*) filter (wanted and true_score > 0.5) / greatest(sum(claims), 1) as "precision",
           count(*) filter (wanted and true_score > 0.5)
               / greatest(count(*) filter (wanted), 1) as recall
    from (select *, model_name not like '%binary' or true_label = 'positive' as wanted,
                 (positive_score > 0.5)::int + if(model_name like '%binary', 0,
                     (negative_score > 0.5)::int + (neutral_score > 0.5)::int) as claims
          from {_LABELLED_PREDICTIONS})
    group by model_name"""

ENSEMBLE_REPORT = _class_report(f"""(select true_label, sentiment as pred_label
         from ({BLENDED_SCORES}) join audited_reviews using (audit_id)
         where task = 'three_class')""")

CALIBRATION = f"""
    select model_name,
           list_max(list_filter(range(10), lambda b: confidence >= b / 10))::int as band,
           count(*) as reviews, avg(confidence) as mean_confidence,
           avg((sentiment = true_label)::int) as accuracy
    from {_LABELLED_PREDICTIONS} group by all"""

CLASSIFIER_COMPARISON = f"""
    with predictions as (
        select true_label, [rule_label, s.sentiment, f.sentiment, e.sentiment,
                            if(rule_label = 'negative' or s.confidence < 0.7, rule_label,
                               s.sentiment)] as labels
        from {_SCORED_BY_BOTH} join ({BLENDED_SCORES}) e using (audit_id)
        where task = 'three_class'),
    classes as (
        select method, label, count(*) filter (true_label = label) as support,
               count(*) filter (labels[place] = label) as predicted,
               count(*) filter (true_label = label and labels[place] = label) as hits
        from (select *, unnest({SENTIMENT_LIST}) as label
              from (values ('rule', 1), ('sequence', 2), ('forest', 3), ('ensemble', 4),
                           ('hybrid', 5)) methods (method, place))
             left join predictions on label in (true_label, labels[place])
        group by method, label)
    select method, sum(support)::bigint as reviews, sum(hits)::bigint as correct,
           correct / greatest(reviews, 1) as accuracy,
           avg(2 * hits / greatest(support + predicted, 1)) as macro_f1,
           max(hits / greatest(support, 1)) filter (label = 'negative') as negative_recall
    from classes group by method"""

THRESHOLD_SWEEP = f"""
    select pct as threshold_pct, count(true_label) as reviews,
           count(*) filter (by_rule) as rule_decided,
           count(*) filter (if(by_rule, rule_label, sentiment) = true_label) as correct,
           correct / greatest(reviews, 1) as accuracy
    from {_PERCENTS} left join (
        select *, confidence < pct / 100
                  or (rule_label = 'negative' and sentiment <> 'negative') as by_rule
        from (select *, unnest(range(0, 101, 5)) as pct from {shared.with_rule_labels(_LABELLED_PREDICTIONS)}
              where model_name = 'sequence')) using (pct)
    group by pct"""

_MIXED_SCORES = [
    f"(pct / 100 * s.{sentiment}_score + (1 - pct / 100) * f.{sentiment}_score)"
    for sentiment in ("negative", "neutral", "positive")
]

WEIGHT_SWEEP = f"""
    select pct as sequence_pct, count(true_label) as reviews,
           count(*) filter ({shared.argmax_sentiment(*_MIXED_SCORES, "1e-9")} = true_label) as correct,
           correct / greatest(reviews, 1) as accuracy,
           row_number() over (order by correct desc, pct) = 1 as is_best
    from {_PERCENTS}
         left join (select *, unnest(range(0, 101, 5)) as pct from {_SCORED_BY_BOTH}) using (pct)
    group by pct"""

_PHRASES = " union all ".join(
    f"select unnest([{shared.quote_literals(phrases)}]) as phrase, '{polarity}' as polarity"
    for polarity, phrases in RULE_PHRASES.items()
)

PHRASE_PRECISION = f"""
    select phrase, polarity, count(sentiment) as reviews,
           {shared.count_by_sentiment("sentiment", "rated_")},
           if(polarity = 'positive', rated_positive, rated_negative)
               / nullif(reviews, 0) as agreement
    from ({_PHRASES})
         left join (select sentiment, {shared.lowercase("review_text")} as lowered
                    from {shared.LABELLED_REVIEWS}) on contains(lowered, phrase)
    group by phrase, polarity"""

_WITHOUT_PHRASES = f"""(
    select * from {shared.with_rule_labels(shared.LABELLED_REVIEWS)}
    where strong_hits + moderate_hits + positive_hits = 0)"""

SUGGESTED_PHRASES = " union all ".join(
    f"""select '{sentiment}' as sentiment, term, rank, reviews, hits as agreeing,
               hits / reviews as agreement, lower_bound
        from {shared.find_predictive_terms(_WITHOUT_PHRASES, f"sentiment = '{sentiment}'")}"""
    for sentiment in ("negative", "positive")
)
