"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`starsift.plans.profile`."""

from starsift.operators.reports import BOX_METRICS
from starsift.plans import shared_sql as shared
from starsift.plans.shared_sql import (
    LABELLED_REVIEWS,
    SENTIMENT_LIST,
    unpivot_metrics,
    split_on_whitespace,
)

_RATING_METRICS = ("ratings", "mean", "std", "minimum", "q1", "median", "q3", "maximum")


def _rating_summary(table: str) -> str:
    return f"""(
        select count(rating) as ratings, avg(rating) as mean, stddev_samp(rating) as std,
               min(rating) as minimum, quantile_cont(rating, 0.25) as q1,
               quantile_cont(rating, 0.5) as median, quantile_cont(rating, 0.75) as q3,
               max(rating) as maximum
        from {table})"""


def _top_categories(table: str) -> str:
    return f"""(
        select category, count(*) as mentions,
               (row_number() over (order by count(*) desc, category))::int as rank
        from (select unnest(string_split(categories, ',')) as category from {table}
              where categories not in ({shared.MARKERS}))
        group by category
        qualify rank <= 10)"""


def _words_with_positions(table: str, text: str) -> str:
    return f"""(
        select review_id, sentiment, unnest(cut) as spelling, generate_subscripts(cut, 1) as place
        from (select *, {shared.cloud_words(text)} as cut from {table}))"""


# CTEs that find bigram collocations. The enclosing query must define the "kept" CTE of input words.
_COLLOCATION_CTES = """
    words as (
        select sentiment, word, count(*) as uses,
               sum(count(*)) over (partition by sentiment) as total
        from kept group by sentiment, word),
    neighbours as (
        select x.sentiment, x.word as first_word, y.word as second_word,
               x.spelling || ' ' || y.spelling as spelling
        from kept x join kept y on x.review_id = y.review_id and x.place + 1 = y.place
        where x.word <> y.word),
    margins as (
        select p.*, occurrences::double as c, x.uses::double as a, y.uses::double as b,
               x.total::double as n
        from (select sentiment, first_word, second_word, count(*) as occurrences
              from neighbours group by all) p
             join words x on x.sentiment = p.sentiment and x.word = first_word
             join words y on y.sentiment = p.sentiment and y.word = second_word),
    phrases as (
        select sentiment, first_word, second_word, occurrences,
               2 * list_sum(list_transform(
                   [[c, a * b], [a - c, a * (n - b)], [b - c, (n - a) * b],
                    [n - a - b + c, (n - a) * (n - b)]],
                   lambda cell: if(cell[1] > 0, cell[1] * ln(cell[1] * n / cell[2]), 0))) as score
        from margins where c * n > a * b and score > 30)"""

SENTIMENT_DISTRIBUTION = f"""
    select sentiment, count(review_id) as reviews,
           coalesce(100 * reviews / nullif(sum(reviews) over (), 0), 0) as "percent",
           count(*) filter (len({split_on_whitespace("review_text")}) > 0) as with_text,
           reviews is not distinct from min(nullif(reviews, 0)) over () as is_smallest
    from (select unnest({SENTIMENT_LIST}) as sentiment)
         left join {LABELLED_REVIEWS} using (sentiment)
    group by sentiment"""

CLASS_PROFILE = f"""
    select coalesce(sum(n), 0)::bigint as reviews, count(*) as classes, min(n) as smallest_class
    from (select count(*) as n from {LABELLED_REVIEWS} group by sentiment)"""

RATING_SUMMARY = f"select * from {_rating_summary(LABELLED_REVIEWS)}"

TOP_CATEGORIES = f"select * from {_top_categories('product_reviews')}"

WORD_COUNT_BOXES = "select * from " + shared.box_stats(
    LABELLED_REVIEWS, "sentiment", f"len({split_on_whitespace('review_text')})"
)

TERM_FREQUENCIES = "select * from " + shared.term_frequencies(
    LABELLED_REVIEWS, "sentiment", "review_text"
)

COLLOCATIONS = f"""
    with kept as materialized (
        select *, spelling as word
        from {_words_with_positions(LABELLED_REVIEWS, shared.lowercase("review_text"))}
        where {shared.is_content_word("spelling")}),
    {_COLLOCATION_CTES}
    select * from phrases"""

_TEXT_WITH_CONTRACTIONS = "replace(cleaned_text || ' ', 'n t ', 'n''t ')"

WORD_CLOUDS = f"""
    with lowered as materialized (
        select * from (select *, {shared.lowercase("spelling")} as token
                       from {_words_with_positions(shared.PREPARED_REVIEWS, _TEXT_WITH_CONTRACTIONS)})
        where {shared.is_content_word("token")}),
    kept as materialized (
        select w.*, coalesce(lemma, singular.token, w.token) as word
        from lowered w
             left join noun_lemmas using (token)
             left join (select distinct sentiment, token from lowered
                        where not ends_with(token, 's')) singular
                    on singular.sentiment = w.sentiment and singular.token || 's' = w.token),
    {_COLLOCATION_CTES},
    terms as (
        select sentiment, first(spelling order by n desc, spelling) as term, 1 as words,
               sum(n) - (select coalesce(sum(occurrences), 0) from phrases p
                         where p.sentiment = s.sentiment
                           and s.word in (first_word, second_word)) as uses
        from (select sentiment, word, spelling, count(*) as n from kept group by all) s
        group by sentiment, word
        union all
        select sentiment, first(spelling order by n desc, spelling), 2, sum(n)
        from (select *, count(*) as n from neighbours group by all)
             join phrases using (sentiment, first_word, second_word)
        group by sentiment, first_word, second_word)
    select sentiment, term, words, uses::bigint as occurrences,
           (row_number() over (partition by sentiment order by uses desc, term))::int as rank,
           uses / max(uses) over (partition by sentiment) as weight
    from terms where uses > 0
    qualify rank <= 100"""

DATASET_PROFILE = f"""
    with reviews as materialized (select * from {shared.PREPARED_REVIEWS}),
    boxes as (select * from {shared.box_stats("reviews", "sentiment", "word_count")})
    select 'total' as section, 'all' as item, 'reviews' as metric, count(*)::double as value
    from reviews
    union all
    select 'sentiment', sentiment, 'reviews', count(review_id)
    from (select unnest({SENTIMENT_LIST}) as sentiment) left join reviews using (sentiment)
    group by sentiment
    union all {unpivot_metrics("boxes", "word_count", "sentiment", BOX_METRICS)}
    union all {unpivot_metrics(_rating_summary("reviews"), "rating", "'all'", _RATING_METRICS)}
    union all {unpivot_metrics(_top_categories("reviews"), "category", "category", ["mentions"])}
    union all
    select 'words_' || sentiment, word, 'weight', weight
    from {shared.term_frequencies("reviews", "sentiment", "processed_text")}"""
