"""Names, thresholds and wording shared by every job.

Everything a data team may want to tune (feature list, churn window, risk
cut-offs, action wording, model sizes) lives here as plain values, and every
operator takes it as a parameter with these values as defaults.
"""

from __future__ import annotations

# Raw marketplace sources, in load order.
RAW_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
    "raw_product_category_name_translation",
)

# Order statuses that never count as a purchase.
INVALID_ORDER_STATUSES = ("canceled", "unavailable")

# Label column and id columns of the modelling table.
LABEL_COL = "is_churned"
ID_COLS = ("customer_id", "customer_unique_id")

# The 22 model features, in vector order.
FEATURE_COLS = (
    "frequency",
    "total_revenue",
    "avg_order_value",
    "avg_freight",
    "avg_items_per_order",
    "avg_distinct_products",
    "avg_delivery_delay",
    "late_delivery_count",
    "avg_review_score",
    "has_bad_review",
    "perfect_review_count",
    "review_with_comment_count",
    "used_voucher",
    "used_credit_card",
    "used_boleto",
    "used_installment",
    "avg_installments",
    "category_diversity",
    "customer_lifetime_days",
    "purchase_rate_per_day",
    "late_delivery_rate",
    "bad_review_rate",
)

# A customer whose last purchase is more than this many whole days before the
# reference date is labelled churned.
CHURN_DAYS = 90

# Probability at or above which a customer is predicted to churn (the F1-tuned
# value used when a model carries no tuned threshold of its own).
DEFAULT_THRESHOLD = 0.368

# Right-closed risk tiers: (lower bound exclusive, upper bound inclusive, name).
RISK_TIERS = (
    (0.0, 0.4, "low"),
    (0.4, 0.6, "medium"),
    (0.6, 0.8, "high"),
    (0.8, 1.0, "critical"),
)

# Retention action per risk tier; any other tier, or none, gets TIER_DEFAULT_ACTION.
TIER_ACTIONS = {
    "critical": "Contact for shopping experience support and 30% voucher gift for next shopping",
    "high": "Send email and 15% voucher gift for next shopping",
    "medium": "Push notification for customer to notice",
}
TIER_DEFAULT_ACTION = "Ignore"

# Retention action per top churn reason (the feature with the largest
# attribution); any other feature gets REASON_DEFAULT_ACTION.
REASON_ACTIONS = {
    "frequency": "Not many products for a shopping - send recommendation based on their favorite_category",
    "avg_review_score": "Low review - prior customer service/ support, focus on customer shopping experience",
    "has_bad_review": "Has a bad review/ experience - contact for support + gifting/ voucher",
    "late_delivery_count": "Delivery latency - escalate on logistic team",
    "avg_order_value": "Bill price is low - bundle deal recommendation",
    "total_revenue": "Low income - gift loyalty points",
    "bad_review_rate": "High rate of bad reviews - rechecking the quality of the product",
    "late_delivery_rate": "High rate of late delivery - change the delivery team",
    "purchase_rate_per_day": "Low shopping frequency rate - Open reactivation campaign",
}
REASON_DEFAULT_ACTION = "Gifting voucher 10% for the next shopping"

# Boosted-tree setups. Both use 200 trees of depth 6 at rate 0.05 and seed 42.
GBT_PARAMS = {"maxIter": 200, "maxDepth": 6, "stepSize": 0.05, "seed": 42}
WEIGHTED_POSITIVE_WEIGHT = 4.0
BALANCED_MIN_ROWS_PER_LEAF = 5

# Model names in the registry.
WEIGHTED_MODEL = "weighted_gbt"
BALANCED_MODEL = "balanced_gbt"
LOGISTIC_MODEL = "logistic"

# Split and oversampling defaults.
SEED = 42
TEST_FRACTION = 0.2
SMOTE_K = 5
