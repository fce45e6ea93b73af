"""Reference SQL for each query that can be expressed in plain SQL."""

from kindred.plans import (
    features,
    hashing,
    live,
    models,
    ratings,
    recall,
    slope_one,
)

REFERENCE_SQL = {
    slope_one.slope_one_job: slope_one.LISTS_FROM_LINES_SQL,
    slope_one.slope_one_train_job: slope_one.DEVIATIONS_FROM_LINES_SQL,
    slope_one.slope_one_resumable_scoring: slope_one.LISTS_FROM_FEED_SQL,
    slope_one.slope_one_textbook_top10: slope_one.TEXTBOOK_LISTS_SQL,
    slope_one.slope_one_zero_pair_impact: slope_one.ZERO_PAIR_IMPACT_SQL,
    slope_one.slope_one_pruned_top10: slope_one.PRUNED_LISTS_SQL,
    slope_one.slope_one_item_audience: slope_one.ITEM_AUDIENCE_SQL,
    slope_one.slope_one_pair_predictions: slope_one.PAIR_PREDICTIONS_SQL,
    slope_one.slope_one_holdout_error: slope_one.HOLDOUT_ERROR_SQL,
    recall.neighbour_recall_job: recall.NEIGHBOUR_RECALL_SQL,
    recall.saved_similarity_recall_job: recall.SAVED_NEIGHBOUR_RECALL_SQL,
    recall.till_recall_job: recall.TILL_RECALL_SQL,
    recall.merge_weight_tuning_job: recall.MERGE_WEIGHT_TRIALS_SQL,
    recall.user_cf_recommendations: recall.USER_CF_SQL,
    recall.diversified_recommendations: recall.DIVERSIFIED_LISTS_SQL,
    recall.cold_start_recommendations: recall.COLD_START_SQL,
    recall.item_cf_recommendations: recall.ITEM_CF_SQL,
    recall.random_walk_recommendations: recall.RANDOM_WALK_SQL,
    recall.next_item_transitions: recall.NEXT_ITEMS_SQL,
    recall.repeat_purchase_recommendations: recall.REPEAT_PURCHASES_SQL,
    recall.popular_recommendations: recall.POPULAR_SQL,
    recall.recall_blend_job: recall.BLENDED_LISTS_SQL,
    recall.lookalike_audience: recall.LOOKALIKE_AUDIENCE_SQL,
    recall.recall_ranking_metrics: recall.RANKING_METRICS_SQL,
    recall.recall_catalog_coverage: recall.CATALOG_COVERAGE_SQL,
    recall.slot_hit_rates: recall.SLOT_HIT_RATES_SQL,
    ratings.ratings_load_job: ratings.SUMMED_LINES_SQL,
    ratings.rating_line_rejects: ratings.RATING_LINE_REJECTS_SQL,
    ratings.ratings_sum: ratings.SUMMED_EVENTS_SQL,
    ratings.ratings_last_wins: ratings.RATINGS_LAST_WINS_SQL,
    ratings.hot_items: ratings.HOT_ITEMS_SQL,
    ratings.ratings_without_hot_items: ratings.RATINGS_WITHOUT_HOT_ITEMS_SQL,
    ratings.user_sparse_vectors: ratings.USER_SPARSE_VECTORS_SQL,
    ratings.ratings_rescaled: ratings.RATINGS_RESCALED_SQL,
    ratings.dense_id_dictionary: ratings.DENSE_ID_DICTIONARY_SQL,
    ratings.ratings_time_split: ratings.RATINGS_TIME_SPLIT_SQL,
    ratings.implicit_ratings_export: ratings.IMPLICIT_RATINGS_SQL,
    ratings.hot_cutoff_sweep: ratings.HOT_CUTOFF_SWEEP_SQL,
    features.feature_assembly_job: features.ASSEMBLED_VECTORS_SQL,
    features.feature_block_audit: features.FEATURE_BLOCK_AUDIT_SQL,
    features.indexed_features: features.INDEXED_FEATURES_SQL,
    features.user_features_standardized: features.STANDARDIZED_FEATURES_SQL,
    features.feature_drift_report: features.FEATURE_DRIFT_SQL,
    features.statistic_blocks_build: features.STATISTIC_BLOCKS_SQL,
    features.rank_blocks_build: features.RANK_BLOCKS_SQL,
    features.share_blocks_build: features.SHARE_BLOCKS_SQL,
    features.calendar_blocks_build: features.CALENDAR_BLOCKS_SQL,
    features.class_blocks_build: features.CLASS_BLOCKS_SQL,
    hashing.minhash_signatures: hashing.MINHASH_SIGNATURES_SQL,
    hashing.projection_signatures: hashing.PROJECTION_SIGNATURES_SQL,
    hashing.minhash_pair_join: hashing.MINHASH_PAIRS_SQL,
    hashing.minhash_bucket_neighbours: hashing.MINHASH_NEIGHBOURS_SQL,
    hashing.projection_bucket_neighbours: hashing.BUCKET_NEIGHBOURS_SQL,
    hashing.minhash_recall_audit: hashing.MINHASH_RECALL_SQL,
    hashing.projection_recall_audit: hashing.PROJECTION_RECALL_SQL,
    hashing.lsh_bucket_load: hashing.BUCKET_LOAD_SQL,
    models.basket_association_rules: models.ASSOCIATION_RULES_SQL,
    live.ratings_upsert: live.RATING_LEDGER_SQL,
    live.item_deviations_incremental: live.UPDATED_MODEL_SQL,
    live.rating_neighbours_refresh: live.NEIGHBOUR_CHANGES_SQL,
    live.feature_history_merge: live.FEATURE_HISTORY_SQL,
    live.stream_rating_totals: ratings.SUMMED_LINES_SQL,
    live.stream_hot_items: live.WEEKLY_HOT_ITEMS_SQL,
    live.stream_item_deviations: live.FEED_DEVIATIONS_SQL,
    live.stream_feature_assembly: live.DATED_VECTORS_SQL,
    live.stream_user_sessions: live.USER_SESSIONS_SQL,
    live.stream_impression_hits: live.HIT_RATES_SQL,
    live.stream_neighbour_candidates: live.NEIGHBOUR_CANDIDATES_SQL,
    live.stream_minhash_index: live.MINHASH_INDEX_SQL,
}
