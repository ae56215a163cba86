"""DuckDB reference queries for the jobs in :mod:`starsift.plans.products`."""

from starsift.plans import shared_sql as shared
from starsift.plans.shared_sql import LABELLED_REVIEWS, count_by_sentiment

PRODUCT_SUMMARY = f"""
    select product_id, count(*) as reviews, {count_by_sentiment("sentiment", "rated_")},
           {count_by_sentiment("hybrid_label", "text_")},
           count(*) filter (
               list_sort([sentiment, hybrid_label]) = ['negative', 'positive']) as conflicts,
           avg(confidence) as mean_confidence
    from {shared.HYBRID_REVIEWS} where product_id is not null group by product_id"""

COMPLAINT_TERMS = f"""
    with complaints as materialized (
        select *, count(*) over (partition by product_id) as total
        from {LABELLED_REVIEWS} where product_id is not null and sentiment = 'negative')
    select product_id, word,
           (row_number() over (partition by product_id
                               order by count(distinct review_id) desc, word))::int as rank,
           count(distinct review_id) as reviews, reviews / total as share
    from (select *, unnest(string_split(processed_text, ' ')) as word
          from {shared.with_processed_text("complaints", "review_id")})
    where regexp_full_match(word, '[a-z]+')
    group by product_id, word, total qualify rank <= 5"""

MONTHLY_CATEGORY_SENTIMENT = f"""
    select category, month_start, count(*) as reviews, {count_by_sentiment("sentiment")},
           negative / reviews as negative_share
    from (select sentiment, unnest(list_distinct(string_split(categories, ','))) as category,
                 date_trunc('month', make_timestamp(epoch_us(posted_at)))::date as month_start
          from {LABELLED_REVIEWS}
          where posted_at is not null and categories not in ({shared.MARKERS}))
    group by category, month_start"""
