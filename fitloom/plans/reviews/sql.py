"""DuckDB reference queries defining the expected results of the review jobs."""

from html.entities import html5

from fitloom.plans.sql import ordered_split_sql, roc_auc_sql

TERMS = r"regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}')"

_NAMED_ENTITIES = ", ".join(
    "('&{}', {})".format(name, " || ".join(f"chr({ord(char)})" for char in text))
    for name, text in html5.items()
    if name.endswith(";")
)
_MARKUP = (
    r"(?is)<!--.*?-->|<script([\s/][^>]*)?>.*?</script\s*>|<style([\s/][^>]*)?>.*?</style\s*>"
    r"|(?-i)<[A-Za-z/!][^>]*>"
)


def _clean_tokens_sql(text: str) -> str:
    return f"""list_filter(
           list_transform(
               regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+'), lambda w: lower(w)),
           lambda w: NOT list_contains(stop_list, w))"""


def _with_stop_words_sql(query: str) -> str:
    return (
        f"(SELECT *, (SELECT list(word) FROM stop_words) AS stop_list FROM ({query}))"
    )


REVIEW_CORPUS_UNION = """
SELECT 'labelled' AS source, line_id, id, sentiment, review FROM reviews
UNION ALL SELECT 'unlabelled', NULL, id, NULL, review FROM reviews_unlabelled"""

REVIEW_ORDERED_SPLIT = f"""
SELECT line_id, sentiment, {ordered_split_sql("line_id")} AS split FROM reviews"""

REVIEW_PLAIN_TEXT = f"""
WITH named(piece, letters) AS (VALUES {_NAMED_ENTITIES}),
cut AS (
    SELECT line_id, regexp_extract_all(
               regexp_replace(review, '{_MARKUP}', '', 'g'), '&#?[A-Za-z0-9]+;|&|[^&]+') AS pieces
    FROM reviews),
decoded AS (
    SELECT line_id, string_agg(
               CASE WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INT)
                    WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;')
                        THEN chr(('0x' || piece[4:-2])::INT)
                    ELSE coalesce(letters, piece) END, '' ORDER BY place) AS text
    FROM (SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)
    LEFT JOIN named USING (piece) GROUP BY line_id)
SELECT line_id, CASE WHEN review IS NOT NULL THEN coalesce(text, '') END AS plain_text
FROM reviews LEFT JOIN decoded USING (line_id)"""

REVIEW_SENTENCES = rf"""
WITH cut AS (
    SELECT line_id, regexp_extract_all(plain_text, '[^ \t\r\n]+[ \t\r\n]*') AS words
    FROM ({REVIEW_PLAIN_TEXT})),
marked AS (
    SELECT *, regexp_matches(word, '[.!?][ \t\r\n]') AND NOT regexp_matches(
                  word, '(^|[^A-Za-z0-9])(Mr|Mrs|Ms|Dr|St|vs|e\.g|i\.e|[A-Z])\.[ \t\r\n]') AS closes
    FROM (SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut))
SELECT line_id, sentence_no,
       regexp_replace(string_agg(word, '' ORDER BY place), '[ \t\r\n]+$', '') AS sentence
FROM (SELECT *, (sum(closes::INT) OVER (PARTITION BY line_id ORDER BY place) - closes::INT)::INT
                    AS sentence_no
      FROM marked)
GROUP BY line_id, sentence_no"""

REVIEW_CLEAN_TOKENS = f"""
SELECT line_id, tokens, coalesce(array_to_string(tokens, ' '), '') AS joined
FROM (SELECT line_id, {_clean_tokens_sql("plain_text")} AS tokens
      FROM {_with_stop_words_sql(REVIEW_PLAIN_TEXT)})"""

REVIEW_SENTENCE_TOKENS = f"""
SELECT line_id, coalesce(sentences, []) AS sentences
FROM reviews LEFT JOIN (
    SELECT line_id, list({_clean_tokens_sql("sentence")} ORDER BY sentence_no) AS sentences
    FROM {_with_stop_words_sql(REVIEW_SENTENCES)} GROUP BY line_id) USING (line_id)"""

REVIEW_DOCUMENT_VECTORS = f"""
WITH cleaned AS ({REVIEW_CLEAN_TOKENS}),
parts AS (
    SELECT line_id, generate_subscripts(vector, 1) AS place, unnest(vector)::DOUBLE AS part
    FROM (SELECT line_id, unnest(tokens) AS word FROM cleaned) JOIN word_vectors USING (word)
    WHERE len(vector) = 100 AND len(list_filter(vector, lambda x: isfinite(x))) = 100),
sums AS (
    SELECT line_id, max(known) AS n_known, list(total ORDER BY place) AS totals
    FROM (SELECT line_id, place, count(*) AS known, sum(part) AS total FROM parts GROUP BY ALL)
    GROUP BY line_id)
SELECT line_id, len(tokens)::INT AS n_tokens, coalesce(n_known, 0)::INT AS n_known,
       list_transform(range(1, 101), lambda i: coalesce(totals[i] / len(tokens), 0)) AS vector
FROM cleaned LEFT JOIN sums USING (line_id)"""

REVIEW_SENTENCE_DOCUMENT_VECTORS = f"""
SELECT line_id, len(sentences)::INT AS n_sentences, n_tokens, vector
FROM ({REVIEW_SENTENCE_TOKENS}) JOIN ({REVIEW_DOCUMENT_VECTORS}) USING (line_id)"""

REVIEW_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, n_reviews
FROM (SELECT term, count(*) AS occurrences, count(DISTINCT line_id) AS n_reviews
      FROM (SELECT line_id, unnest({TERMS}) AS term FROM reviews)
      WHERE term NOT IN (SELECT word FROM stop_words)
      GROUP BY term HAVING n_reviews >= 2 ORDER BY occurrences DESC, term LIMIT 1000)"""

_BAGS = f"""
WITH counts AS (
    SELECT source, line_id, term, count(*) AS n
    FROM (SELECT 'train' AS source, line_id, unnest({TERMS}) AS term FROM reviews
          UNION ALL SELECT 'score', line_id, unnest({TERMS}) FROM reviews_to_score)
    GROUP BY ALL),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
           ln((1 + (SELECT count(*) FROM reviews)) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE source = 'train' GROUP BY term)"""

REVIEW_TERM_COUNTS = f"""{_BAGS}
SELECT source, line_id, term, term_index, n FROM counts JOIN vocabulary USING (term)"""

REVIEW_TFIDF_WEIGHTS = f"""{_BAGS}
SELECT source, line_id, term,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY source, line_id)) AS weight
FROM counts JOIN vocabulary USING (term)"""

REVIEW_BAYES_MODEL = f"""
WITH labelled AS (SELECT * FROM reviews WHERE sentiment IN (0, 1)),
uses AS (SELECT sentiment, unnest({TERMS}) AS term, 1 AS once FROM labelled),
cells AS (
    SELECT sentiment, ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
           unnest((SELECT list(DISTINCT term) FROM uses)) AS term
    FROM labelled GROUP BY sentiment)
SELECT sentiment, term, count(once) AS occurrences,
       ln((count(once) + 1) / sum(count(once) + 1) OVER (PARTITION BY sentiment)) AS log_likelihood,
       log_prior
FROM cells LEFT JOIN uses USING (sentiment, term) GROUP BY sentiment, term, log_prior"""

_HOLDOUT = f"if({ordered_split_sql('line_id')} = 'test', 0, -1)", 1
_FOUR_FOLDS = "ntile(4) OVER (PARTITION BY sentiment ORDER BY line_id) - 1", 4


def _bayes_scores_sql(fold_expr: str, folds: int, param_ids: str = "range(18)") -> str:
    """Build the `settings`, `vocabulary` and `scores` CTEs, fitting per parameter set and fold."""
    return f"""
WITH settings AS (
    SELECT id::INT AS param_id, (1 + id // 6)::INT AS min_df,
           [0.01, 0.1, 1.0][1 + id // 2 % 3]::DOUBLE AS alpha,
           ['count', 'tfidf'][1 + id % 2] AS weighting
    FROM (SELECT unnest({param_ids}) AS id)),
labelled AS (SELECT *, ({fold_expr})::INT AS fold FROM reviews WHERE sentiment IN (0, 1)),
counts AS (
    SELECT line_id, term, count(*) AS n
    FROM (SELECT line_id, unnest({TERMS}) AS term FROM labelled) GROUP BY ALL),
members AS (
    SELECT *, unnest(range({folds})) AS fit
    FROM (SELECT line_id, sentiment, fold, unnest({param_ids}) AS param_id FROM labelled)
    JOIN settings USING (param_id)),
fits AS (
    SELECT param_id, fit, count(*) AS size,
           ln(nullif(sum(sentiment), 0) / nullif(sum(1 - sentiment), 0)) AS prior
    FROM members WHERE fold <> fit GROUP BY ALL),
vocabulary AS (
    SELECT param_id, fit, term, ln((1 + size) / (1 + count(*))) + 1 AS idf
    FROM members JOIN counts USING (line_id) JOIN fits USING (param_id, fit) WHERE fold <> fit
    GROUP BY param_id, fit, term, size, min_df HAVING count(*) >= min_df),
weights AS (
    SELECT *, if(weighting = 'count', n,
                 n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY param_id, fit, line_id))
              ) AS weight
    FROM members JOIN counts USING (line_id) JOIN vocabulary USING (param_id, fit, term)),
smoothed AS (
    SELECT param_id, fit, term, sum(weight * sentiment) + alpha AS liked,
           sum(weight * (1 - sentiment)) + alpha AS disliked
    FROM weights WHERE fold <> fit GROUP BY param_id, fit, term, alpha),
ratios AS (
    SELECT param_id, fit, term,
           ln(liked / sum(liked) OVER model) - ln(disliked / sum(disliked) OVER model) AS ratio
    FROM smoothed WINDOW model AS (PARTITION BY param_id, fit)),
evidence AS (
    SELECT param_id, line_id, sum(weight * ratio) AS total
    FROM weights JOIN ratios USING (param_id, fit, term) WHERE fold = fit GROUP BY ALL),
scores AS (
    SELECT param_id, line_id, sentiment, fold, prior + coalesce(total, 0) AS log_odds,
           round(log_odds, 6) AS score
    FROM members LEFT JOIN fits USING (param_id, fit) LEFT JOIN evidence USING (param_id, line_id)
    WHERE fold = fit)"""


def _bayes_holdout_sql(param_id: int) -> str:
    return f"""{_bayes_scores_sql(*_HOLDOUT, f"[{param_id}]")}
SELECT line_id, sentiment, log_odds, (score > 0)::INT AS predicted,
       avg(((score > 0)::INT = sentiment)::INT) OVER () AS accuracy,
       (SELECT auc FROM {roc_auc_sql("scores", "sentiment", "score")}) AS auc
FROM scores WHERE log_odds IS NOT NULL"""


def _bayes_grid_search_sql(
    fold_expr: str, folds: int, count_table: str, count_alias: str
) -> str:
    return f"""{_bayes_scores_sql(fold_expr, folds)}
SELECT s.*, (SELECT count(*) FROM {count_table} c WHERE c.param_id = s.param_id) AS {count_alias}, auc,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, param_id) = 1 AS best
FROM settings s LEFT JOIN {roc_auc_sql("scores", "sentiment", "score", "param_id")}
  ON param_id = part AND (SELECT count(*) = count(score) FROM scores)"""


REVIEW_BAYES_COUNTS = _bayes_holdout_sql(param_id=4)
REVIEW_BAYES_TFIDF = _bayes_holdout_sql(param_id=5)
REVIEW_BAYES_GRID_SEARCH = _bayes_grid_search_sql(
    *_HOLDOUT, "vocabulary", "vocabulary_size"
)
REVIEW_BAYES_GRID_SEARCH_CV = _bayes_grid_search_sql(*_FOUR_FOLDS, "scores", "n")

REVIEW_BAYES_OUT_OF_FOLD = f"""{_bayes_scores_sql(*_FOUR_FOLDS, "[4]")}
SELECT line_id, sentiment, fold, log_odds, auc AS fold_auc
FROM scores LEFT JOIN {roc_auc_sql("scores", "sentiment", "score", "fold")} ON fold = part"""
