"""Multi-step jobs: the dashboard snapshot and the published serving tables."""

from faretrail.plans.dashboard import DashboardSnapshot, dashboard_panels, dashboard_refresh
from faretrail.plans.publish import publish_category_revenue, publish_top_products

__all__ = [
    "DashboardSnapshot",
    "dashboard_panels",
    "dashboard_refresh",
    "publish_category_revenue",
    "publish_top_products",
]
