"""DuckDB SQL equivalents of the jobs in :mod:`starsift.plans.scoring`."""

from starsift.plans import shared_sql as shared
from starsift.plans.shared_sql import argmax_sentiment, lowercase, with_rule_labels

_SCORES = ("negative_score", "neutral_score", "positive_score")
_SCORE_COLUMNS = ", ".join(_SCORES)

RULE_LABELS = f"""
    select review_id, strong_hits, moderate_hits, positive_hits, rule_label
    from {with_rule_labels("product_reviews")}"""

LISTED_RULE_LABELS = f"""
    with texts as materialized (
        select review_id, {lowercase("review_text")} as lowered from product_reviews),
    terms as materialized (
        select distinct {lowercase("term")} as phrase, polarity from opinion_terms where term <> '')
    select review_id, (count(*) filter (polarity = 'strong_negative'))::int as strong_hits,
           (count(*) filter (polarity = 'moderate_negative'))::int as moderate_hits,
           (count(*) filter (polarity = 'positive'))::int as positive_hits,
           {shared.RULE_LABEL} as rule_label
    from texts left join terms on contains(lowered, phrase)
    group by review_id"""

SCORED_REVIEWS = f"""
    select review_id, model_label as sentiment, confidence, {_SCORE_COLUMNS}
    from {shared.with_model_scores("product_reviews", "review_id")}"""

HYBRID_LABELS = f"""
    select review_id, model_label, confidence, rule_label, hybrid_label,
           if(by_rule, 'rule', 'model') as decided_by
    from {shared.HYBRID_REVIEWS}"""

DECIDED_LABELS = f"""
    select audit_id, model_name, {argmax_sentiment(*_SCORES)} as sentiment,
           greatest({_SCORE_COLUMNS}) as confidence, {_SCORE_COLUMNS}
    from (select distinct audit_id, model_name,
                 if(len(scores) = 1, 1 - scores[1], scores[1]) as negative_score,
                 if(len(scores) = 3, scores[2], null) as neutral_score,
                 scores[-1] as positive_score
          from model_scores
          where len(scores) = case model_name when 'sequence' then 3 when 'forest' then 3
                                   when 'forest_binary' then 2 when 'sequence_binary' then 1 end
            and len(scores) = len(list_filter(scores, lambda p: p between 0 and 1)))"""

BLENDED_SCORES = f"""
    with decided as materialized ({DECIDED_LABELS})
    select audit_id, task, {argmax_sentiment(*_SCORES, "1e-9")} as sentiment,
           greatest({_SCORE_COLUMNS}) as confidence, {_SCORE_COLUMNS}
    from (select s.audit_id, if(s.model_name = 'sequence', 'three_class', 'binary') as task,
                 0.7 * s.negative_score + 0.3 * f.negative_score as negative_score,
                 0.7 * s.neutral_score + 0.3 * f.neutral_score as neutral_score,
                 0.7 * s.positive_score + 0.3 * f.positive_score as positive_score
          from decided s join decided f
               on s.audit_id = f.audit_id and s.model_name <> f.model_name
              and f.model_name = replace(s.model_name, 'sequence', 'forest'))"""

LOGGED_HYBRID_LABELS = f"""
    select audit_id, d.sentiment as model_label, coalesce(d.confidence, 0.5) as confidence,
           rule_label,
           if(d.confidence >= 0.7 and rule_label <> 'negative', d.sentiment,
              rule_label) as hybrid_label
    from {with_rule_labels("audited_reviews")}
         left join (select * from ({DECIDED_LABELS}) where model_name = 'sequence') d
                   using (audit_id)"""

ALIGNMENT_PROBLEMS = f"""
    select audit_id, model_name,
           case when logged is null then 'missing' when expected is null then 'orphan'
                when sentiment is null then 'unusable' end as problem,
           coalesce(logged, 0) as score_rows
    from (select audit_id, unnest(['sequence', 'forest']) as model_name, true as expected
          from audited_reviews)
         full join (select audit_id, model_name, count(*) as logged from model_scores
                    where model_name in ('sequence', 'forest') group by all)
                   using (audit_id, model_name)
         left join ({DECIDED_LABELS}) using (audit_id, model_name)
    where problem is not null"""
