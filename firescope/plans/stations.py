"""Where to build a limited number of drone stations, one after another.

Possible sites form a fixed grid.  Every detection knows the few sites within
reach, and detections with the same sites count together: such a patch of
ground lies between the circles of neighbouring sites, so the number of patches
depends on the grid, not on the detections.  The choice runs over these sums.
After each choice only the gains of sites that share a patch with it change.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firescope.config import DEFAULT_CONFIG, FireConfig
from firescope.functions.columns import exact
from firescope.functions.geo import haversine_km, in_box

PLAN = "build_order int, latitude double, longitude double, new_detections bigint, new_frp double, covered_share double"


@dataclass(frozen=True)
class SiteGrid:
    """Sites in steps of `step` degrees from (south, west), `rows` by `columns` of them."""

    south: float = -54.875
    west: float = -72.875
    step: float = 0.25
    rows: int = 136
    columns: int = 80

    def place(self, site: int) -> tuple[float, float]:
        return self.south + self.step * (site // self.columns), self.west + self.step * (site % self.columns)


def reached_patches(rows: DataFrame, grid: SiteGrid, reach_km: float) -> DataFrame:
    """Rows and summed power by the set of sites within reach: (sites, n, frp).

    Sites up to one row and three columns from the nearest are tried; that covers 25 km in
    steps of 0.25 degrees as far south as 60 degrees.  Distances are only computed to sites
    in the rows and columns that the circle around the place touches.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    row, column = (F.round((c - low) / grid.step).cast("int") for c, low in ((latitude, grid.south), (longitude, grid.west)))
    tall = reach_km / 111  # degrees, a little more than the reach
    wide = tall / F.cos(F.radians(F.abs(latitude) + tall))

    def lines(nearest: Column, steps: range, count: int, place: Column, low: float, reach: Column | float) -> Column:
        return F.filter(F.array(*[nearest + s for s in steps]), lambda i: i.between(0, count - 1) & (F.abs(low + i * grid.step - place) <= reach))

    def sites_of(y: Column) -> Column:
        near = F.filter(lines(column, range(-3, 4), grid.columns, longitude, grid.west, wide),
                        lambda x: haversine_km(latitude, longitude, grid.south + y * grid.step, grid.west + x * grid.step) <= reach_km)
        return F.transform(near, lambda x: y * grid.columns + x)

    sites = F.flatten(F.transform(lines(row, range(-1, 2), grid.rows, latitude, grid.south, tall), sites_of))
    places = rows.groupBy("latitude", "longitude").agg(F.count("*").alias("n"), F.sum(exact("frp")).alias("frp"))
    return places.groupBy(sites.alias("sites")).agg(F.sum("n").alias("n"), F.sum("frp").alias("frp"))


def rollout_plan(valid: DataFrame, stations: int = 20, grid: SiteGrid = SiteGrid(), reach_km: float = 25.0, cfg: FireConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next best site, `stations` times or until every row is reached.

    Each choice adds the most power not yet reached, rounded to 2 decimals;
    ties go to the southernmost, then the westernmost site.  Without rows in
    the national box there is no plan.
    """
    patches = reached_patches(valid.filter(in_box(cfg.national_box)), grid, reach_km).collect()
    total = sum((p.frp for p in patches), Decimal(0))
    of_site, gain = defaultdict(list), defaultdict(Decimal)
    for number, p in enumerate(patches):
        for site in p.sites:
            of_site[site].append(number)
            gain[site] += p.frp
    cent, covered, open_patches, chosen = Decimal("0.01"), Decimal(0), set(range(len(patches))), []
    while gain and len(chosen) < stations and any(patches[i].sites for i in open_patches):
        best = min(gain, key=lambda s: (-gain[s].quantize(cent, ROUND_HALF_UP), s))
        new = open_patches.intersection(of_site[best])
        if not new:
            break
        open_patches -= new
        for number in new:
            for site in patches[number].sites:
                gain[site] -= patches[number].frp
        power = sum((patches[i].frp for i in new), Decimal(0))
        covered += power
        chosen.append((len(chosen) + 1, *grid.place(best), sum(patches[i].n for i in new), float(power.quantize(cent, ROUND_HALF_UP)), float(covered / total)))
    return valid.sparkSession.createDataFrame(chosen, PLAN)
