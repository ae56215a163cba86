"""DuckDB SQL equivalents of the jobs in :mod:`starsift.plans.text`."""

from starsift.plans.shared_sql import (
    LABELLED_REVIEWS,
    PREPARED_REVIEWS,
    clean_text,
    with_processed_text,
    tokenize,
)

RATING_LABELS = f"select review_id, rating, sentiment from {LABELLED_REVIEWS}"

CLEANED_TEXTS = f"select review_id, {clean_text('review_text')} as cleaned_text from product_reviews"

TOKENS = f"""
    select review_id, coalesce(array_to_string(cut, ' '), '') as tokens,
           len(cut)::int as token_count
    from (select review_id, {tokenize("review_text")} as cut from product_reviews)"""

PROCESSED_TEXTS = f"""
    select review_id, processed_text, token_count
    from {with_processed_text("product_reviews", "review_id")}"""

PLURAL_LEMMAS = f"""
    with vocabulary as (
        select token, count(*) as occurrences
        from (select unnest({tokenize(clean_text("review_text"))}) as token from product_reviews)
        where regexp_full_match(token, '[a-z]+')
        group by token),
    endings (plural, singular) as (
        values ('s', ''), ('ses', 's'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
               ('men', 'man'), ('ies', 'y'))
    select token, left(token, length(token) - length(plural)) || singular as lemma, occurrences
    from vocabulary join endings on ends_with(token, plural)
    where lemma in (select token from vocabulary)
    qualify row_number() over (partition by token order by length(lemma), lemma) = 1"""

PREPARED_TEXTS = f"""
    select review_id, rating, sentiment, has_title, cleaned_text, processed_text, text_length,
           word_count
    from {PREPARED_REVIEWS}"""
