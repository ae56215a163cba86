"""DuckDB SQL equivalents of the final outputs of the jobs in :mod:`starsift.plans.streams`."""

from starsift.plans import shared_sql as shared
from starsift.plans.ingest_sql import LATEST_EVENTS, LOADED_REVIEWS

_DISTINCT_TEXTS = """(
    select distinct * from review_feed where change_kind <> 'delete' and review_text <> '')"""

PREPARED_UPLOADS = f"""
    with uploaded as materialized (select *, row_number() over () as line from ({LOADED_REVIEWS}))
    select file_id, sentiment, processed_text, word_count
    from {shared.prepare_table("uploaded", "line")}"""

DELIVERED_RULE_LABELS = f"""
    select event_id, review_id, strong_hits, moderate_hits, positive_hits, rule_label
    from {shared.with_rule_labels("review_feed")} where review_text <> ''"""

SCORED_EVENTS = f"""
    select event_id, review_id,
           left(review_text, 100) || if(length(review_text) > 100, '...', '') as preview,
           model_label as sentiment, confidence, negative_score, neutral_score, positive_score
    from {shared.with_model_scores(_DISTINCT_TEXTS, "event_id")}"""

DAILY_AGREEMENT = f"""
    select make_timestamp(epoch_us(coalesce(changed_at, received_at)))::date as review_day,
           sentiment as rating_label, model_label, count(*) as events,
           count(*) filter (
               epoch_us(received_at) - epoch_us(changed_at) > 86400000000) as late_events
    from {shared.with_model_scores(shared.with_rating_labels(_DISTINCT_TEXTS), "event_id")}
    group by all"""

LIVE_PRODUCT_COUNTS = f"""
    select product_id, count(*) as reviews, {shared.count_by_sentiment("sentiment")}
    from {LATEST_EVENTS}
    where change_kind <> 'delete' and product_id is not null
    group by product_id"""
