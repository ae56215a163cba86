"""Mapping from each job name to the reference SQL statement for its expected result."""

from starsift.plans import (
    analysis_sql,
    encoding_sql,
    evaluation_sql,
    features_sql,
    ingest_sql,
    products_sql,
    profile_sql,
    scoring_sql,
    streams_sql,
    text_sql,
)

STATEMENTS = {
    "load_review_files": ingest_sql.LOADED_REVIEWS,
    "export_reviews_csv": ingest_sql.EXPORTED_REVIEWS,
    "merge_review_changes": ingest_sql.MERGED_REVIEWS,
    "audit_review_fields": ingest_sql.FIELD_AUDIT,
    "label_ratings": text_sql.RATING_LABELS,
    "clean_review_text": text_sql.CLEANED_TEXTS,
    "tokenize_reviews": text_sql.TOKENS,
    "preprocess_review_text": text_sql.PROCESSED_TEXTS,
    "derive_plural_lemmas": text_sql.PLURAL_LEMMAS,
    "prepare_reviews": text_sql.PREPARED_TEXTS,
    "profile_dataset": profile_sql.DATASET_PROFILE,
    "sentiment_distribution": profile_sql.SENTIMENT_DISTRIBUTION,
    "class_profile": profile_sql.CLASS_PROFILE,
    "rating_summary": profile_sql.RATING_SUMMARY,
    "top_categories": profile_sql.TOP_CATEGORIES,
    "word_count_box_stats": profile_sql.WORD_COUNT_BOXES,
    "label_term_frequencies": profile_sql.TERM_FREQUENCIES,
    "label_collocations": profile_sql.COLLOCATIONS,
    "word_cloud_weights": profile_sql.WORD_CLOUDS,
    "extract_all_features": features_sql.ALL_FEATURES,
    "lexicon_features": features_sql.LEXICON_FEATURES,
    "large_lexicon_features": features_sql.LISTED_LEXICON_FEATURES,
    "syntactic_features": features_sql.SYNTACTIC_FEATURES,
    "ngram_counts": features_sql.NGRAM_COUNTS,
    "tfidf_vocabulary": features_sql.TFIDF_VOCABULARY,
    "tfidf_feature_names": features_sql.FIRST_FEATURE_NAMES,
    "tfidf_weights": features_sql.TFIDF_WEIGHTS,
    "label_top_tfidf_terms": features_sql.DISTINCTIVE_TERMS,
    "build_tfidf_features": features_sql.HELD_OUT_WEIGHTS,
    "word_index": encoding_sql.WORD_INDEX,
    "padded_sequences": encoding_sql.PADDED_SEQUENCES,
    "vocabulary_coverage": encoding_sql.VOCABULARY_COVERAGE,
    "encode_labels": encoding_sql.ENCODED_LABELS,
    "encode_model_inputs": encoding_sql.MODEL_INPUTS,
    "rule_sentiment": scoring_sql.RULE_LABELS,
    "large_phrase_rules": scoring_sql.LISTED_RULE_LABELS,
    "score_review_batch": scoring_sql.SCORED_REVIEWS,
    "hybrid_sentiment": scoring_sql.HYBRID_LABELS,
    "hybrid_from_logged_scores": scoring_sql.LOGGED_HYBRID_LABELS,
    "decide_labels": scoring_sql.DECIDED_LABELS,
    "blend_ensemble_scores": scoring_sql.BLENDED_SCORES,
    "check_score_alignment": scoring_sql.ALIGNMENT_PROBLEMS,
    "prediction_accuracy": evaluation_sql.PREDICTION_ACCURACY,
    "classification_report": evaluation_sql.CLASS_REPORT,
    "confusion_matrix": evaluation_sql.CONFUSION_MATRIX,
    "evaluate_model_scores": evaluation_sql.MODEL_METRICS,
    "evaluate_ensemble": evaluation_sql.ENSEMBLE_REPORT,
    "confidence_calibration": evaluation_sql.CALIBRATION,
    "compare_classifiers": evaluation_sql.CLASSIFIER_COMPARISON,
    "hybrid_threshold_sweep": evaluation_sql.THRESHOLD_SWEEP,
    "ensemble_weight_sweep": evaluation_sql.WEIGHT_SWEEP,
    "rule_phrase_precision": evaluation_sql.PHRASE_PRECISION,
    "suggest_rule_phrases": evaluation_sql.SUGGESTED_PHRASES,
    "analyze_misclassifications": analysis_sql.MISCLASSIFIED,
    "error_transitions": analysis_sql.TRANSITIONS,
    "error_transition_table": analysis_sql.TRANSITION_TABLE,
    "error_top_words": analysis_sql.ERROR_WORDS,
    "error_prone_terms": analysis_sql.ERROR_PRONE_TERMS,
    "error_examples": analysis_sql.ERROR_EXAMPLES,
    "error_rate_by_length": analysis_sql.ERROR_RATES,
    "predicted_label_shares": analysis_sql.LABEL_SHARES,
    "analysis_dashboard": analysis_sql.DASHBOARD,
    "product_sentiment_summary": products_sql.PRODUCT_SUMMARY,
    "product_complaint_terms": products_sql.COMPLAINT_TERMS,
    "category_monthly_sentiment": products_sql.MONTHLY_CATEGORY_SENTIMENT,
    "stream_review_files": streams_sql.PREPARED_UPLOADS,
    "stream_rule_sentiment": streams_sql.DELIVERED_RULE_LABELS,
    "stream_score_reviews": streams_sql.SCORED_EVENTS,
    "stream_daily_agreement": streams_sql.DAILY_AGREEMENT,
    "stream_product_sentiment": streams_sql.LIVE_PRODUCT_COUNTS,
}
