"""DuckDB SQL fragments shared by the queries of several jobs."""

from collections.abc import Iterable

from starsift.functions.fields import MISSING_MARKERS
from starsift.functions.rules import HIT_COLUMNS, RULE_PHRASES


def quote_literals(values: Iterable[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


MARKERS = quote_literals(MISSING_MARKERS)
SENTIMENT_LIST = "['negative', 'neutral', 'positive']"
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def lowercase(text: str) -> str:
    """Lowercase Unicode text, including the dotted capital I and final sigma that DuckDB misses."""
    dotted_i_replaced = f"replace(coalesce({text}, ''), chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def split_on_whitespace(text: str) -> str:
    """Split the text into a list of whitespace-delimited tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITE_SPACE}]+')"


def clean_text(text: str) -> str:
    """Lowercase the text, strip HTML tags and URLs, and keep only a-z, apostrophes and spaces."""
    without_tags = rf"regexp_replace({lowercase(text)}, '<[^\n]*?>', '', 'g')"
    without_urls = (
        f"regexp_replace({without_tags}, '(http|www)[^{WHITE_SPACE}]+', '', 'g')"
    )
    return f"trim(regexp_replace({without_urls}, '[^a-z'']+', ' ', 'g'))"


def tokenize(text: str) -> str:
    """Split the text into a list of word, contraction and punctuation tokens."""
    suffix_pattern = "[nN]''[tT]|''([lL][lL]|[rR][eE]|[vV][eE]|[sSmMdD])?"
    return rf"""flatten(list_transform(
        regexp_extract_all(coalesce({text}, ''), '[\pL\pN'']+|[^{WHITE_SPACE}]'),
        lambda w: string_split(regexp_replace(w, '([^''])({suffix_pattern})$', '\1 \2'), ' ')))"""


def with_rating_labels(table: str) -> str:
    """Add the parsed ``rating`` and its ``sentiment`` label."""
    number_pattern = r"^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$"
    return f"""(
        select *, case when rating >= 4 then 'positive' when rating <= 2 then 'negative'
                       else 'neutral' end as sentiment
        from (select * exclude (parsed),
                     case when coalesce(review_rating, '') in ({MARKERS}) then 0
                          when isfinite(parsed) then parsed end as rating
              from (select *,
                           try_cast(regexp_extract(review_rating, '{number_pattern}', 1) as double)
                               as parsed
                    from {table})))"""


def with_normalized_text(table: str, key: str, text: str) -> str:
    """Add ``processed_text`` and ``token_count``, computed from already cleaned text."""
    return f"""(
        with texts as materialized (select * from {table}),
        placed as (
            select {key}, unnest(cut) as token, generate_subscripts(cut, 1) as place
            from (select {key}, {tokenize(text)} as cut from texts)),
        joined as (
            select {key}, count(*) as kept,
                   string_agg(coalesce(lemma, token), ' ' order by place) as words
            from placed left join noun_lemmas using (token)
            where token not in (select word from stop_words)
            group by {key})
        select texts.*, coalesce(words, '') as processed_text, coalesce(kept, 0)::int as token_count
        from texts left join joined using ({key}))"""


def with_processed_text(table: str, key: str) -> str:
    """Add ``processed_text`` and ``token_count``, computed from the raw review text."""
    return with_normalized_text(table, key, clean_text("review_text"))


def prepare_table(table: str, key: str) -> str:
    """Label and clean the reviews, prepend titles, lemmatise and drop rows with empty text."""
    cleaned_body = clean_text(f"if(review_text in ({MARKERS}), '', review_text)")
    with_titles = f"""(
        select *, coalesce(review_title, '') not in ({MARKERS}) as has_title,
               if(has_title, review_title || '. ', '') || {cleaned_body} as cleaned_text
        from {with_rating_labels(table)})"""
    return f"""(
        select *, length(cleaned_text)::int as text_length,
               len({split_on_whitespace("cleaned_text")})::int as word_count
        from {with_normalized_text(with_titles, key, "cleaned_text")}
        where processed_text <> '')"""


LABELLED_REVIEWS = with_rating_labels("product_reviews")
PREPARED_REVIEWS = prepare_table("product_reviews", "review_id")

RULE_LABEL = """
    case when strong_hits > 0 or (moderate_hits > 0 and positive_hits = 0) then 'negative'
         when positive_hits > 0 and moderate_hits = 0 then 'positive' else 'neutral' end"""


def with_rule_labels(table: str) -> str:
    """Add match counts for the built-in phrases and the resulting ``rule_label``."""
    hit_counts = ", ".join(
        f"len(list_filter([{quote_literals(RULE_PHRASES[polarity])}], lambda p: contains(lowered, p)))::int"
        f" as {column}"
        for polarity, column in HIT_COLUMNS.items()
    )
    return f"""(
        select * exclude (lowered), {hit_counts}, {RULE_LABEL} as rule_label
        from (select *, {lowercase("review_text")} as lowered from {table}))"""


def argmax_sentiment(
    negative: str, neutral: str, positive: str, tolerance: str = "0"
) -> str:
    """Select the first sentiment whose score is within ``tolerance`` of the maximum."""
    threshold = f"greatest({negative}, {neutral}, {positive}) - {tolerance}"
    return f"""case when {negative} >= {threshold} then 'negative'
                    when {neutral} >= {threshold} then 'neutral' else 'positive' end"""


def with_model_scores(table: str, key: str) -> str:
    """Add ``model_label``, ``confidence`` and class scores, computed from the token weights."""
    return f"""(
        with inputs as materialized (select * from {with_processed_text(table, key)}),
        totals as (
            select {key}, 1000.0::double * greatest(count(negative_weight), 1) as scale,
                   coalesce(sum(negative_weight), 0) as neg,
                   coalesce(sum(neutral_weight), 0) as neu,
                   coalesce(sum(positive_weight), 0) as pos
            from (select {key}, unnest(string_split(processed_text, ' ')) as token from inputs)
                 left join token_weights using (token)
            group by {key})
        select inputs.*, {argmax_sentiment("neg", "neu", "pos")} as model_label,
               exp(neg / scale) + exp(neu / scale) + exp(pos / scale) as odds,
               exp(neg / scale) / odds as negative_score,
               exp(neu / scale) / odds as neutral_score,
               exp(pos / scale) / odds as positive_score,
               greatest(negative_score, neutral_score, positive_score) as confidence
        from inputs join totals using ({key}))"""


HYBRID_REVIEWS = f"""(
    select *,
           confidence < 0.7 or (rule_label = 'negative' and model_label <> 'negative') as by_rule,
           if(by_rule, rule_label, model_label) as hybrid_label
    from {with_rule_labels(with_model_scores(LABELLED_REVIEWS, "review_id"))})"""


def count_by_sentiment(label: str, prefix: str = "") -> str:
    """Build one row count aggregate per sentiment."""
    sentiments = ("negative", "neutral", "positive")
    return ", ".join(
        f"count(*) filter ({label} = '{name}') as {prefix}{name}" for name in sentiments
    )


def box_stats(table: str, label: str, length: str) -> str:
    """Compute box plot statistics of ``length`` per label."""
    return f"""(
        with lengths as materialized (select {label}, ({length})::int as n from {table}),
        boxes as (
            select {label}, quantile_cont(n, 0.25) as q1, quantile_cont(n, 0.5) as median,
                   quantile_cont(n, 0.75) as q3,
                   q1 - 1.5 * (q3 - q1) as low, q3 + 1.5 * (q3 - q1) as high
            from lengths group by {label})
        select {label}, count(*) as reviews, min(n) as minimum, q1, median, q3, max(n) as maximum,
               least(q1, min(n) filter (n >= low)) as whisker_low,
               greatest(q3, max(n) filter (n <= high)) as whisker_high,
               count(*) filter (n < low or n > high) as outliers
        from lengths join boxes using ({label})
        group by {label}, q1, median, q3)"""


def cloud_words(text: str) -> str:
    """Extract a list of word cloud tokens from the text, stripping any trailing 's."""
    return rf"""list_transform(regexp_extract_all({text}, '[\pL\pN_][\pL\pN_'']*'),
                               lambda w: regexp_replace(w, '''[sS]$', ''))"""


def is_content_word(word: str) -> str:
    """Build a predicate that excludes numbers and stop words."""
    stop_words = "select s.word from stop_words s"
    return f"(not regexp_full_match({word}, '[0-9]+') and {word} not in ({stop_words}))"


def term_frequencies(table: str, label: str, text: str) -> str:
    """Select the 100 most frequent words per label, with their rank and weight."""
    return f"""(
        select {label}, word, count(*) as occurrences,
               (row_number() over (partition by {label} order by count(*) desc, word))::int as rank,
               count(*) / max(count(*)) over (partition by {label}) as weight
        from (select {label}, unnest({cloud_words(lowercase(text))}) as word from {table})
        where {is_content_word("word")} and {label} is not null
        group by {label}, word
        qualify rank <= 100)"""


def find_predictive_terms(table: str, condition: str) -> str:
    """Select the 20 terms most predictive of ``condition``, ranked by Wilson score lower bound."""
    unigrams = rf"regexp_extract_all({lowercase('review_text')}, '[\pL\pN_]{{2,}}')"
    bigrams = "list_transform(words[2:], lambda word, i: words[i] || ' ' || word)"
    return f"""(
        select *, (row_number() over (order by lower_bound desc, term))::int as rank
        from (select term, count(*) as reviews, count(*) filter (met) as hits,
                     (hits + 1.96 ** 2 / 2
                      - 1.96 * sqrt(hits * (reviews - hits) / reviews + 1.96 ** 2 / 4))
                         / (reviews + 1.96 ** 2) as lower_bound
              from (select met, unnest(list_distinct(words || {bigrams})) as term
                    from (select {condition} as met, {unigrams} as words from {table}))
              group by term having hits > 0)
        qualify rank <= 20)"""


def unpivot_metrics(table: str, section: str, item: str, metrics: Iterable[str]) -> str:
    """Unpivot the metric columns into (section, item, metric, value) report rows."""
    values = ", ".join(f'"{metric}"::double' for metric in metrics)
    return f"""
        select '{section}' as section, {item} as item, unnest([{quote_literals(metrics)}]) as metric,
               unnest([{values}]) as value
        from {table}"""
