"""Tests that compare each exact query with its DuckDB reference SQL."""

import pytest

from shelfrank.plans import (
    baskets,
    baskets_sql,
    census,
    census_sql,
    clicks,
    clicks_sql,
    ratings,
    ratings_sql,
    recall,
    recall_sql,
)
from tests.support import assert_matches_sql, get_data_folder, get_physical_plan

REFERENCE_SQL = {
    clicks.audit_click_shards: clicks_sql.SHARD_AUDIT,
    clicks.distinct_impressions: clicks_sql.DISTINCT_IMPRESSIONS,
    clicks.label_counts: clicks_sql.LABEL_COUNTS,
    clicks.describe_measures: clicks_sql.NUMERIC_FEATURE_STATISTICS,
    clicks.id_cardinalities: clicks_sql.ID_CARDINALITIES,
    clicks.category_dictionary: clicks_sql.CATEGORY_DICTIONARY,
    clicks.attach_categories: clicks_sql.CATEGORY_INDICES,
    clicks.replace_outliers: clicks_sql.OUTLIERS_REPLACED,
    clicks.recency_decay: clicks_sql.RECENCY_DECAY,
    clicks.one_hot_ids: clicks_sql.ONE_HOT_IDS,
    clicks.assemble_click_features: clicks_sql.ASSEMBLED_FEATURES,
    clicks.index_low_cardinality_slots: clicks_sql.INDEXED_SLOTS,
    clicks.roc_auc: clicks_sql.ROC_AUC,
    clicks.click_loss_metrics: clicks_sql.LOSS_METRICS,
    census.load_census_files: census_sql.PARSED_CENSUS_LINES,
    census.complete_census_rows: census_sql.COMPLETE_ROWS,
    census.minmax_scale: census_sql.MIN_MAX_SCALED,
    census.quartile_bins: census_sql.QUARTILE_BINS,
    census.equal_width_bins: census_sql.EQUAL_WIDTH_BINS,
    census.sorted_category_codes: census_sql.SORTED_CATEGORY_CODES,
    census.crossed_columns: census_sql.CROSSED_COLUMNS,
    census.binned_one_hot_features: census_sql.BINNED_ONE_HOT,
    census.wide_features: census_sql.WIDE_ONE_HOT,
    census.deep_features: census_sql.DEEP_FEATURES,
    census.apply_fitted_encoders: census_sql.HELDOUT_ENCODED,
    ratings.load_rating_files: ratings_sql.PARSED_RATING_LINES,
    ratings.rating_stats: ratings_sql.RATING_STATISTICS,
    ratings.sorted_rating_log: ratings_sql.SORTED_LOG,
    ratings.leave_last_five_split: ratings_sql.LEAVE_LAST_FIVE,
    ratings.temporal_split: ratings_sql.TEMPORAL_SPLIT,
    ratings.user_sequences: ratings_sql.USER_SEQUENCES,
    ratings.item_transition_graph: ratings_sql.ITEM_TRANSITIONS,
    ratings.item_popularity: ratings_sql.ITEM_POPULARITY,
    ratings.item_rating_vectors: ratings_sql.ITEM_RATING_VECTORS,
    ratings.user_rating_vectors: ratings_sql.USER_RATING_VECTORS,
    ratings.heldout_profiles: ratings_sql.HELDOUT_PROFILES,
    ratings.masked_rmse: ratings_sql.MASKED_RMSE,
    ratings.fm_features: ratings_sql.INDICATOR_POSITIONS,
    recall.swing_similarity: recall_sql.SWING_SIMILARITY,
    recall.swing_top_neighbours: recall_sql.SWING_NEIGHBOURS,
    recall.swing_capped_users: recall_sql.SWING_NEIGHBOURS,
    recall.user_overlap: recall_sql.USER_OVERLAP,
    recall.swing_recommendations: recall_sql.SWING_RECOMMENDATIONS,
    recall.evaluate_recommender: recall_sql.SWING_EVALUATION,
    recall.similar_items: recall_sql.NEAREST_ITEMS,
    recall.vector_recommendations: recall_sql.VECTOR_RECOMMENDATIONS,
    recall.embedding_lookup: recall_sql.EDGE_EMBEDDINGS,
    recall.transition_probabilities: recall_sql.TRANSITION_PROBABILITIES,
    baskets.recent_baskets: baskets_sql.RECENT_BASKETS,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.basket_rules_job: baskets_sql.ASSOCIATION_RULES,
    baskets.basket_completion_job: baskets_sql.ORDER_COMPLETIONS,
    baskets.weekly_affinity_job: baskets_sql.WEEKLY_AFFINITIES,
    baskets.order_affinity_job: baskets_sql.ORDER_AFFINITIES,
    baskets.affinity_recommendations: baskets_sql.CATEGORY_RECOMMENDATIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql(spark, query):
    folder = get_data_folder("sf0.01")
    result_df = query(spark, folder)
    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_matches_sql(result_df, REFERENCE_SQL[query], folder)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_large_data_plan_matches_sql_on_edge_cases(spark, query, awkward_folder):
    assert_matches_sql(
        query(spark, awkward_folder), REFERENCE_SQL[query], awkward_folder
    )


def test_split_job_matches_sql_except_for_random_assignment(spark, awkward_folder):
    split_df = ratings.rating_split_job(spark, awkward_folder)
    assert_matches_sql(
        split_df.drop("split"), ratings_sql.DENSE_SPLIT_ROWS, awkward_folder
    )
    assert split_df.where("is_train != (split = 'train')").isEmpty()
    splits_by_user = (
        split_df.where("NOT is_train").toPandas().groupby("user_idx").split.unique()
    )
    assert {tuple(splits) for splits in splits_by_user} == {("valid",), ("test",)}
