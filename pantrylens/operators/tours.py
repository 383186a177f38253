"""Travelling salesman (TSP) heuristic for routing the stops of a single depot."""

import numpy as np

from pantrylens.functions.geo import EARTH, EarthConstants

# Minimum saving in miles for a 2-opt move, so rounding error is not treated as an improvement.
_MIN_IMPROVEMENT = 1e-7


def plan_tour(
    lat: np.ndarray, lon: np.ndarray, earth: EarthConstants = EARTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stop order for a round trip from point 0, and the length of each leg in miles.

    Builds a nearest-neighbour tour, breaking ties by lowest index, then applies 2-opt segment
    reversals until none shortens it (Croes, 1958). Distances are computed on demand, so memory
    is linear in the number of points rather than quadratic.
    """
    cos_lat = np.cos(np.radians(lat))

    def haversine_miles(src: np.ndarray | int, dst: np.ndarray) -> np.ndarray:
        lat_term = np.sin(np.radians(lat[dst] - lat[src]) / 2) ** 2
        lon_term = np.sin(np.radians(lon[dst] - lon[src]) / 2) ** 2
        haversine = np.minimum(lat_term + cos_lat[src] * cos_lat[dst] * lon_term, 1.0)
        return (
            np.arcsin(np.sqrt(haversine))
            * (2 * earth.radius_metres)
            / earth.metres_per_mile
        )

    tour = np.zeros(len(lat) + 1, np.int64)
    unvisited = np.arange(1, len(lat))
    for position in range(1, len(lat)):
        nearest = np.argmin(haversine_miles(tour[position - 1], unvisited))
        tour[position], unvisited = unvisited[nearest], np.delete(unvisited, nearest)

    leg_miles = haversine_miles(tour[:-1], tour[1:])
    improved = True
    while improved:
        improved = False
        for i in range(len(leg_miles) - 2):
            candidates = np.arange(i + 2, len(leg_miles))
            new_miles = haversine_miles(tour[i], tour[candidates]) + haversine_miles(
                tour[i + 1], tour[candidates + 1]
            )
            savings = leg_miles[i] + leg_miles[candidates] - new_miles
            if savings.max() > _MIN_IMPROVEMENT:
                j = candidates[np.argmax(savings)]
                tour[i + 1 : j + 1] = tour[j:i:-1].copy()
                leg_miles[i : j + 1] = haversine_miles(
                    tour[i : j + 1], tour[i + 1 : j + 2]
                )
                improved = True
    return tour[1:-1], leg_miles
