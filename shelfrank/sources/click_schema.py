"""Click log schema, with columns in source file order."""

CATEGORY_FIELDS = ["catid1", "catid2", "catid3"]
ID_FIELDS = ["pid", "cid", *CATEGORY_FIELDS]

# Product attributes, followed by site-wide 1-day, 7-day and all-time product statistics.
PRODUCT_FEATURES = """
    list_price discount is_cat_male is_cat_female
    imp_1d imp_uv_1d click_1d click_uv_1d add_1d add_uv_1d wishlist_1d wishlist_uv_1d
    in_buyers_1d in_sales_1d ctr_1d acr_1d page_imp_1d page_imp_uv_1d wr_1d sales_1d orders_1d
    price_1d gmv_1d buyers_1d buyers_male_1d buyers_female_1d buyers_neutral_1d male_rate_1d
    female_rate_1d neutral_rate_1d refund_1d refund_rate_1d repurchase_rate_1d comment_cnt_1d
    score_1d good_score_rate_1d
    imp_7d imp_uv_7d click_7d click_uv_7d add_7d add_uv_7d wishlist_7d wishlist_uv_7d
    in_buyers_7d in_sales_7d in_sales in_buyers ctr_7d acr_7d page_imp_7d page_imp_uv_7d
    page_imp_uv wr_7d sales_7d sales orders_7d orders price_7d price gmv_7d gmv buyers_7d
    buyers_male_7d buyers_female_7d buyers_neutral_7d buyers male_rate_7d female_rate_7d
    neutral_rate_7d refund_7d refund refund_rate_7d refund_rate repurchase_rate_7d
    repurchase_rate comment_cnt_7d comment_cnt score_7d score score_description score_quality
    good_score_rate_7d good_score_rate
""".split()

# Timestamps in the typed log. Text shards store days since the action, or -1 for never.
LAST_ACTION_FIELDS = """
    lst_visit lst_add lst_wishlist lst_product_buynow lst_cart_buynow lst_buynow
""".split()

# Shopper flags and statistics.
SHOPPER_FEATURES = """
    coupon_sensitive is_country_in is_country_me is_country_us is_male is_female is_ios
    visit_3d_u visit_7d_u imp_7d_u click_7d_u add_7d_u wishlist_7d_u purchase_7d_u
    atv_u real_atv_u real_pay_u total_orders_u refund_cnt_u comment_cnt_u cnt
""".split()

SHOPPER_NUMERIC_FIELDS = ["lifecycle_label", *LAST_ACTION_FIELDS, *SHOPPER_FEATURES]
SHARD_NUMERIC_FIELDS = [*PRODUCT_FEATURES, *SHOPPER_NUMERIC_FIELDS]
SHARD_TYPES = {
    "log_date": "string",
    "pid": "bigint",
    **dict.fromkeys(CATEGORY_FIELDS, "string"),
    **dict.fromkeys(PRODUCT_FEATURES, "double"),
    "cid": "string",
    **dict.fromkeys(SHOPPER_NUMERIC_FIELDS, "double"),
    "label": "int",
}
SHARD_FIELDS = list(SHARD_TYPES)
