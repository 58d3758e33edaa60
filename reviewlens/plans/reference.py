"""Which query each reference SQL statement describes.

Maps a query name to ``(function, sql)``: the Spark query and the DuckDB SQL
that states its result over the raw tables registered as views.  The tests
run both and compare; queries whose result SQL cannot state (sketches,
resampling, streams, writers) have no entry.
"""

from __future__ import annotations

from reviewlens.plans import feed, insights, releases, reviews, sentiment, series, streams, words
from reviewlens.sources import words as word_tables

REFERENCE_SQL = {
    "table_shape": (reviews.table_shape, reviews.TABLE_SHAPE_SQL),
    "describe_reviews": (reviews.describe_reviews, reviews.DESCRIBE_REVIEWS_SQL),
    "missing_value_counts": (reviews.missing_value_counts, reviews.MISSING_VALUE_COUNTS_SQL),
    "flag_missing_values": (reviews.flag_missing_values, reviews.FLAG_MISSING_VALUES_SQL),
    "parse_review_dates": (reviews.parse_review_dates, reviews.PARSE_REVIEW_DATES_SQL),
    "first_reviews": (reviews.first_reviews, reviews.FIRST_REVIEWS_SQL),
    "sample_reviews_fraction": (reviews.sample_reviews_fraction, reviews.SAMPLE_REVIEWS_FRACTION_SQL),
    "sample_reviews_n": (reviews.sample_reviews_n, reviews.SAMPLE_REVIEWS_N_SQL),
    "grade_counts": (reviews.grade_counts, reviews.GRADE_COUNTS_SQL),
    "grade_bands": (reviews.grade_bands, reviews.GRADE_BANDS_SQL),
    "grade_band_shares": (reviews.grade_band_shares, reviews.GRADE_BAND_SHARES_SQL),
    "grade_histogram": (reviews.grade_histogram, reviews.GRADE_HISTOGRAM_SQL),
    "load_lexicon": (sentiment.load_lexicon, word_tables.LOAD_LEXICON_SQL),
    "lexicon_release_changes": (releases.lexicon_release_changes, releases.LEXICON_RELEASE_CHANGES_SQL),
    "lexicon_conflicts": (sentiment.lexicon_conflicts, sentiment.LEXICON_CONFLICTS_SQL),
    "sentiment_classes": (sentiment.sentiment_classes, sentiment.SENTIMENT_CLASSES_SQL),
    "class_counts": (sentiment.class_counts, sentiment.CLASS_COUNTS_SQL),
    "class_reviews": (sentiment.class_reviews, sentiment.CLASS_REVIEWS_SQL),
    "score_histogram": (sentiment.score_histogram, sentiment.SCORE_HISTOGRAM_SQL),
    "polarity_breakdown": (sentiment.polarity_breakdown, sentiment.POLARITY_BREAKDOWN_SQL),
    "score_review_lines": (sentiment.score_review_lines, sentiment.SCORE_REVIEW_LINES_SQL),
    "publication_sentiment_summary": (
        sentiment.publication_sentiment_summary,
        sentiment.PUBLICATION_SENTIMENT_SUMMARY_SQL,
    ),
    "publication_name_variants": (sentiment.publication_name_variants, sentiment.PUBLICATION_NAME_VARIANTS_SQL),
    "monthly_sentiment_trend": (sentiment.monthly_sentiment_trend, sentiment.MONTHLY_SENTIMENT_TREND_SQL),
    "band_class_crosstab": (sentiment.band_class_crosstab, sentiment.BAND_CLASS_CROSSTAB_SQL),
    "extreme_reviews_per_publication": (
        sentiment.extreme_reviews_per_publication,
        sentiment.EXTREME_REVIEWS_PER_PUBLICATION_SQL,
    ),
    "length_by_class": (sentiment.length_by_class, sentiment.LENGTH_BY_CLASS_SQL),
    "lexicon_coverage": (sentiment.lexicon_coverage, sentiment.LEXICON_COVERAGE_SQL),
    "unknown_terms_top": (sentiment.unknown_terms_top, sentiment.UNKNOWN_TERMS_TOP_SQL),
    "length_by_score": (series.length_by_score, series.LENGTH_BY_SCORE_SQL),
    "regression_band": (series.regression_band, series.REGRESSION_BAND_SQL),
    "grade_score_correlation": (sentiment.grade_score_correlation, sentiment.GRADE_SCORE_CORRELATION_SQL),
    "series_sorted_by_length": (series.series_sorted_by_length, series.SERIES_SORTED_BY_LENGTH_SQL),
    "series_sorted_by_score": (series.series_sorted_by_score, series.SERIES_SORTED_BY_SCORE_SQL),
    "score_length_regression": (series.score_length_regression, series.SCORE_LENGTH_REGRESSION_SQL),
    "score_length_regression_all": (series.score_length_regression_all, series.SCORE_LENGTH_REGRESSION_ALL_SQL),
    "normalized_text": (words.normalized_text, words.NORMALIZED_TEXT_SQL),
    "review_tokens": (words.tokens, words.REVIEW_TOKENS_SQL),
    "review_word_counts": (words.review_word_counts, words.REVIEW_WORD_COUNTS_SQL),
    "review_word_frequencies": (words.review_word_frequencies, words.REVIEW_WORD_FREQUENCIES_SQL),
    "tokens_without_stopwords": (words.tokens_without_stopwords, words.TOKENS_WITHOUT_STOPWORDS_SQL),
    "lemmatized_tokens": (words.lemmatized_tokens, words.LEMMATIZED_TOKENS_SQL),
    "adjective_tokens": (words.adjective_tokens, words.ADJECTIVE_TOKENS_SQL),
    "adjective_counts_by_class": (words.adjective_counts_by_class, words.ADJECTIVE_COUNTS_BY_CLASS_SQL),
    "top_adjectives_by_class": (words.top_adjectives_by_class, words.TOP_ADJECTIVES_BY_CLASS_SQL),
    "duplicate_review_texts": (words.duplicate_review_texts, words.DUPLICATE_REVIEW_TEXTS_SQL),
    "frequent_tokens_approx": (words.frequent_tokens_approx, words.FREQUENT_TOKENS_APPROX_SQL),
    "word_cloud_weights": (words.word_cloud_weights, words.WORD_CLOUD_WEIGHTS_SQL),
    "feed_lines_per_file": (feed.feed_lines_per_file, feed.FEED_LINES_PER_FILE_SQL),
    "score_explanations": (insights.score_explanations, insights.SCORE_EXPLANATIONS_SQL),
    "grade_score_disagreements": (insights.grade_score_disagreements, insights.GRADE_SCORE_DISAGREEMENTS_SQL),
    "topic_sentiment": (insights.topic_sentiment, insights.TOPIC_SENTIMENT_SQL),
    "distinctive_terms_by_class": (words.distinctive_terms_by_class, words.DISTINCTIVE_TERMS_BY_CLASS_SQL),
    "monthly_trend_release_effect": (releases.monthly_trend_release_effect, releases.MONTHLY_TREND_RELEASE_EFFECT_SQL),
    "stream_score_settling": (streams.stream_score_settling, streams.STREAM_SCORE_SETTLING_SQL),
    "feed_arrival_lag": (feed.feed_arrival_lag, feed.FEED_ARRIVAL_LAG_SQL),
}
