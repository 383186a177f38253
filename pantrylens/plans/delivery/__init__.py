"""Geocoding, supplier coverage, supplier network and supplier demand queries."""

from pantrylens.plans.delivery.coverage import (
    capacity_limited_assignment,
    nearest_three_suppliers,
    new_supplier_sites,
    place_nearest_supplier,
    recoverable_customers,
    state_coverage,
    suppliers_within_radius,
)
from pantrylens.plans.delivery.demand import (
    supplier_ingredient_demand,
    supplier_outage_impact,
    supplier_top_preferences,
)
from pantrylens.plans.delivery.network import (
    backup_chains,
    nearest_other_supplier,
    neighbouring_supplier_cities,
    relay_routes,
    supplier_distance_matrix,
    supplier_zones,
)
from pantrylens.plans.delivery.outages import plan_area_outages
from pantrylens.plans.delivery.places import (
    anchor_distances,
    canonical_cities,
    geocode_addresses,
    place_spelling_repair,
)
from pantrylens.plans.delivery.trips import delivery_rounds

__all__ = [
    "anchor_distances",
    "backup_chains",
    "canonical_cities",
    "capacity_limited_assignment",
    "delivery_rounds",
    "geocode_addresses",
    "nearest_other_supplier",
    "nearest_three_suppliers",
    "neighbouring_supplier_cities",
    "new_supplier_sites",
    "place_nearest_supplier",
    "place_spelling_repair",
    "plan_area_outages",
    "recoverable_customers",
    "relay_routes",
    "state_coverage",
    "supplier_distance_matrix",
    "supplier_ingredient_demand",
    "supplier_outage_impact",
    "supplier_top_preferences",
    "supplier_zones",
    "suppliers_within_radius",
]
