"""Radius join: all (left, right) point pairs within a great-circle distance.

A naive theta join compares every pair (a nested-loop join). Here the sphere
is cut into a grid of cells at least as large as the radius, so a right point
can only be near a left point in the left point's own cell or a neighbouring
one. Each right row gets its one cell; each left row is replicated to the
cells its circle can reach (3 x 3 at mid latitudes); an ordinary equi-join on
the cell key then pairs candidates, and an exact test keeps the pairs within
the radius.

The grid is latitude-banded. Rows of cells have a fixed height of the radius
in degrees of latitude. The width of the cells of one row is chosen from the
highest latitude any circle reaching the row can have, so a circle never
spans more than three cells of a row. Rows whose circles reach a pole have a
single cell, and longitudes wrap around at +-180 degrees. Every pair within
the radius therefore meets exactly once, so no ``distinct`` is needed.

The exact test runs once per candidate pair, so it is kept cheap: each point
is turned into a unit vector once, before the join, and a candidate passes
when its chord length is within the chord of the radius, which is the same
test as the haversine distance but needs no trigonometry per pair. The
haversine distance itself is computed only for the pairs that pass, and only
when the caller uses it.

Join strategy: one plan for all sizes. A dense cell would hold most candidate
pairs, so the right rows of a cell are dealt over ``SALTS`` parts and the left
rows are repeated for each. Both sides are partitioned by cell and part in a
set number, which adaptive execution leaves alone: it would merge partitions by
their few input bytes, not by their many pairs. Spark may still broadcast the
left side where its own size estimate allows.

Everything is a built-in column expression, so it stays in whole-stage code
generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions.geo import EARTH_RADIUS_KM, haversine_km

# Relative padding of cell sizes and circle spans against rounding.
CELL_PAD = 1e-3

# Parts over which the right rows of each cell are dealt.
SALTS = 8

# Where only sums are asked for: bands of latitude over which a cell is dealt, and
# strips of a band and slots of a strip, for each unit of the square root of a band's points.
BANDS, STRIPS, SLOTS = 4, 0.2, 3

_ROW, _COL, _SALT = "_cell_row", "_cell_col", "_cell_part"
_POINT = ("latitude", "longitude")


class Grid:
    """Cell geometry for one radius."""

    def __init__(self, km: float, radius_km: float = EARTH_RADIUS_KM):
        if km <= 0:
            raise ValueError("radius must be positive")
        self.km = km
        self.angle = km / radius_km                      # angular radius, radians
        self.height = math.degrees(self.angle) * (1 + CELL_PAD)
        self.sin_angle = math.sin(self.angle)
        # squared chord of the angular radius on the unit sphere
        self.chord2 = (2 * math.sin(self.angle / 2)) ** 2

    def row(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / self.height)

    def half_span(self, cos_lat: Column) -> Column:
        """Widest longitude offset (degrees) of a circle at a latitude, padded."""
        span = F.when(cos_lat <= self.sin_angle, F.lit(180.0)).otherwise(
            F.degrees(F.asin(F.lit(self.sin_angle) / cos_lat)))
        return span * (1 + CELL_PAD)

    def cells_in_row(self, row: Column) -> Column:
        """Number of cells of a row; wide enough for any circle reaching it."""
        low_edge = (row - 1) * self.height - 90.0
        high_edge = (row + 2) * self.height - 90.0
        top = F.least(F.greatest(F.abs(low_edge), F.abs(high_edge)), F.lit(90.0))
        span = self.half_span(F.cos(F.radians(top)))
        return F.greatest(F.floor(F.lit(360.0) / (span * (1 + CELL_PAD))), F.lit(1)).cast("long")

    def home_cell(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """``df`` with the (row, col) cell each point lies in."""
        with_row = df.withColumn(_ROW, _never_null(self.row(F.col(lat))))
        with_n = with_row.withColumn("_n", self.cells_in_row(F.col(_ROW)))
        col = F.pmod(F.floor((F.col(lon) + 180.0) / (F.lit(360.0) / F.col("_n"))), F.col("_n"))
        return with_n.withColumn(_COL, _never_null(col)).drop("_n")

    def reach_cells(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """``df`` with one row per cell the circle around each point can reach."""
        staged = df.withColumns({
            "_row0": self.row(F.col(lat)),
            "_half": self.half_span(F.cos(F.radians(F.col(lat)))),
        })
        per_row = []
        for i, dy in enumerate((-1, 0, 1)):
            r, n = F.col("_row0") + dy, f"_n{i}"
            staged = staged.withColumn(n, self.cells_in_row(r))
            width = F.lit(360.0) / F.col(n)
            lo = F.floor((F.col(lon) - F.col("_half") + 180.0) / width)
            hi = F.floor((F.col(lon) + F.col("_half") + 180.0) / width)
            staged = staged.withColumns({f"_lo{i}": lo, f"_hi{i}": hi})
            every = (F.col(f"_hi{i}") - F.col(f"_lo{i}") + 1) >= F.col(n)
            start = F.when(every, F.lit(0).cast("long")).otherwise(F.col(f"_lo{i}"))
            stop = F.when(every, F.col(n) - 1).otherwise(F.col(f"_hi{i}"))
            per_row.append(F.transform(F.sequence(start, stop), _cell_of(r, F.col(n))))
        exploded = staged.withColumn("_cell", F.explode(F.flatten(F.array(*per_row))))
        helpers = ["_row0", "_half", "_cell"] + [f"_{k}{i}" for k in ("n", "lo", "hi")
                                                  for i in range(3)]
        return (exploded.withColumns({_ROW: F.col(f"_cell.{_ROW}"), _COL: F.col(f"_cell.{_COL}")})
                .drop(*helpers))


def _cell_of(row: Column, n: Column):
    """Lambda mapping a raw column index of ``row`` to its (row, col) cell."""
    def cell(x: Column) -> Column:
        return F.struct(row.alias(_ROW), F.pmod(x, n).alias(_COL))
    return cell


def _usable(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def _never_null(column: Column) -> Column:
    """The same column, marked as never null. Otherwise joins on it add a null check ahead of
    the projection, which repeats the whole expression many times over for every row."""
    return F.coalesce(column, F.lit(0))


def _unit_vector(prefix: str, lat: str, lon: str) -> dict[str, Column]:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    vector = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return {f"{prefix}{axis}": _never_null(value) for axis, value in vector.items()}


def _chord2(right: str = "_r") -> Column:
    """Squared chord between a left and a right unit vector; products, as powers cost far more."""
    x, y, z = (F.col(f"_l{a}") - F.col(f"{right}{a}") for a in "xyz")
    return x * x + y * y + z * z


def _shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def radius_join(left: DataFrame, right: DataFrame, km: float, *,
                left_lat: str = "latitude", left_lon: str = "longitude",
                right_lat: str = "latitude", right_lon: str = "longitude",
                distance_col: str = "distance_km",
                radius_km: float = EARTH_RADIUS_KM, also: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of every left row with every right row within ``km``.

    ``also`` names columns of both sides that must be equal too; they join the
    keys, so rows that differ there never meet.

    The output has the left columns without the left coordinates, the right
    columns without the right coordinates, and ``distance_col``. Column names
    other than the coordinates must not clash between the sides. Rows with a
    NULL or NaN coordinate have no partner. ``left`` must be a static
    DataFrame; ``right`` may be a stream.
    """
    grid = Grid(km, radius_km)
    l_payload = [c for c in left.columns if c not in (left_lat, left_lon)]
    r_payload = [c for c in right.columns if c not in (right_lat, right_lon, *also)]
    clash = set(l_payload) & set(r_payload)
    if clash:
        raise ValueError(f"columns on both sides of the radius join: {sorted(clash)}")

    l_points = (left.where(_usable(F.col(left_lat), F.col(left_lon)))
                .select(*l_payload, F.col(left_lat).alias("_llat"),
                        F.col(left_lon).alias("_llon")))
    l_cells = grid.reach_cells(l_points, "_llat", "_llon").withColumns(
        _unit_vector("_l", "_llat", "_llon"))

    r_points = (right.where(_usable(F.col(right_lat), F.col(right_lon)))
                .select(*r_payload, *also, F.col(right_lat).alias("_rlat"),
                        F.col(right_lon).alias("_rlon")))
    r_cells = grid.home_cell(r_points, "_rlat", "_rlon").withColumns(
        _unit_vector("_r", "_rlat", "_rlon"))

    keys, parts = [_ROW, _COL, _SALT, *also], _shuffle_partitions(left)
    l_cells = l_cells.withColumn(_SALT, F.explode(F.array(*map(F.lit, range(SALTS)))))
    r_cells = r_cells.withColumn(
        _SALT, F.pmod(F.xxhash64(*r_payload, "_rlat", "_rlon"), F.lit(SALTS)).cast("int"))
    joined = l_cells.repartition(parts, *keys).join(r_cells.repartition(parts, *keys), on=keys)

    chord2 = _chord2()
    distance = haversine_km("_llat", "_llon", "_rlat", "_rlon", radius_km)
    return (joined.where(chord2 <= grid.chord2)
            .select(*l_payload, *r_payload, distance.alias(distance_col)))


def radius_sums(left: DataFrame, right: DataFrame, km: float, sums: tuple[str, ...], *,
                also: tuple[str, ...] = ()) -> DataFrame:
    """:func:`radius_join` for callers that only add up the columns ``sums`` of the right side.

    One row for all left columns and the remaining right ones, with the sums over the
    pairs, most of which are never made. The points of a cell lie in strips of latitude,
    sorted by longitude, with running sums. What a circle holds of a strip is thus a
    difference of two running sums, and only points near its edge are tested one by one.
    A cell has as many strips as the square root of its points asks for, so the work for
    a left row grows with that root. A sum over nothing but NULL is 0. Coordinates are
    named ``latitude`` and ``longitude``; there is no distance.
    """
    grid = Grid(km)
    l_payload = [c for c in left.columns if c not in _POINT]
    by = [c for c in right.columns if c not in (*_POINT, *sums, *also)]
    if clash := set(l_payload) & {*by, *sums}:
        raise ValueError(f"columns on both sides of the radius join: {sorted(clash)}")
    keys, parts = [_ROW, _COL, _SALT, *also], _shuffle_partitions(left)
    kinds = {field.name: field.dataType for field in right.agg(*(F.sum(c).alias(c) for c in sums)).schema}

    strips = _strips(grid, right, keys, by, kinds, parts)
    reach = math.degrees(grid.angle) * (1 + CELL_PAD)
    low = (F.col(_ROW) + F.col(_SALT) / BANDS) * grid.height - 90.0
    l_cells = (grid.reach_cells(left.where(_usable(*map(F.col, _POINT))), *_POINT)
               .withColumn(_SALT, F.explode(F.array(*map(F.lit, range(BANDS)))))
               .where((F.col("latitude") + reach >= low) & (F.col("latitude") - reach <= low + grid.height / BANDS))
               .repartition(parts, *keys))
    phi = F.radians("latitude")
    l_cells = l_cells.withColumns(_unit_vector("_l", *_POINT)).withColumns({
        "_lsin": F.sin(phi), "_lcos": F.cos(phi), "_turn": (F.col("longitude") + 180.0) / 360.0,
        "_south": F.col("latitude") - reach, "_north": F.col("latitude") + reach,
        # Where the circle is widest, and how wide it is there to each side.
        "_top": F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.sin(phi) / math.cos(grid.angle))))),
        "_half": grid.half_span(F.cos(phi)) / 360.0}).drop(*_POINT)
    met = l_cells.join(strips, on=keys).where((F.col("_low") <= F.col("_north")) & (F.col("_high") >= F.col("_south")))

    def versine(edge: str) -> Column:
        """One less the cosine of half the circle's width at a latitude; negative outside it."""
        cos = (math.cos(grid.angle) - F.col("_lsin") * F.col(f"_sin{edge}")) / (F.col("_lcos") * F.col(f"_cos{edge}"))
        return 1.0 - cos

    # From here on lengths are in cells; the slack covers the rounding of the widths. An angle of up to
    # a quarter turn lies between sqrt(2v) and sqrt(2v)(1 + v/6), which cost far less than an arc cosine.
    slack, n, size = 1e-7 / grid.angle, F.col("_n"), F.col("_size")
    offset = F.col("_turn") * n - F.col(_COL)
    met = met.withColumns({"_v0": versine("0"), "_v1": versine("1"), "_at": offset - n * F.floor((offset - 0.5) / n + 0.5)})
    met = met.withColumns({"_v0": F.greatest(F.least("_v0", "_v1"), F.lit(0.0)), "_v1": F.greatest("_v0", "_v1", F.lit(0.0))})
    met = met.withColumns({
        "_in": F.sqrt(F.col("_v0") * 2) / (2 * math.pi) * n - slack,
        "_out": F.when(F.col("_top").between(F.col("_low"), F.col("_high")), F.col("_half")).otherwise(
            F.sqrt(F.col("_v1") * 2) * (1 + F.col("_v1") / 6) / (2 * math.pi)) * n + slack})

    def before(x: Column) -> Column:
        """How many points of the strip lie before a slot."""
        return F.get("_slots", F.greatest(F.lit(0), F.least(size, x.cast("int"))))

    # Near the poles a circle may meet a cell from two sides, so all points are tested there.
    at, sure = F.col("_at"), n >= 8
    met = met.withColumns({
        "_a": F.when(sure, before(F.floor((at - F.col("_out")) * size))).otherwise(0),
        "_d": F.when(sure, before(F.floor((at + F.col("_out")) * size) + 1)).otherwise(F.size("_rx")),
        "_b": F.when(sure, before(F.ceil((at - F.col("_in")) * size))).otherwise(0),
        "_c": F.when(sure, before(F.floor((at + F.col("_in")) * size))).otherwise(0)})
    a, d, held = F.col("_a"), F.col("_d"), F.col("_b") < F.col("_c")
    met = met.withColumns({"_b": F.when(held, F.col("_b")).otherwise(d), "_c": F.when(held, F.col("_c")).otherwise(d)})
    # Number b stands for all points from b up to c, which surely lie in the circle; the others for one point each.
    b, c, i = F.col("_b"), F.col("_c"), F.col("_i")
    last = b + d - c - F.when(b < c, 0).otherwise(1)
    arrays = ["_rx", "_ry", "_rz", *(f"_sum_{name}" for name in sums)]
    near = met.select(*l_payload, *by, "_lx", "_ly", "_lz", *arrays, "_b", "_c",
                      F.explode(F.when(a < d, F.sequence(a, last))).alias("_i"))
    near = near.withColumn("_from", F.when(i <= b, i).otherwise(i + c - b - 1))
    x, y, z = (F.col(f"_l{axis}") - F.get(f"_r{axis}", F.col("_from")) for axis in "xyz")
    near = near.where((i == b) | (x * x + y * y + z * z <= grid.chord2)).withColumn(
        "_to", F.when(i == b, c).otherwise(F.col("_from") + 1))
    return near.groupBy(*l_payload, *by).agg(*(
        F.sum(F.get(f"_sum_{name}", F.col("_to")) - F.get(f"_sum_{name}", F.col("_from"))).cast(kind).alias(name)
        for name, kind in kinds.items()))


def without_close_point(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """The left rows for which one right point of their own small cell doesn't lie within ``km``.

    Where only matters whether there is any point in range, this settles most rows of a
    dense area by one distance each. The rows returned may still have points in range.
    """
    grid = Grid(km / 2)
    known = grid.home_cell(right.where(_usable(*map(F.col, _POINT))), *_POINT).groupBy(_ROW, _COL).agg(
        F.min(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))).alias("_close"))
    distance = haversine_km("latitude", "longitude", "_close.lat", "_close.lon")
    return (grid.home_cell(left, *_POINT).join(known, [_ROW, _COL], "left")
            .where(~F.coalesce(distance <= km, F.lit(False))).select(*left.columns))


def _strips(grid: Grid, right: DataFrame, keys: list[str], by: list[str], kinds: dict, parts: int) -> DataFrame:
    """The right side of :func:`radius_sums`: a row for each strip of latitude of a cell.

    Its points are sorted by longitude. ``_rx``, ``_ry`` and ``_rz`` have their unit vectors and
    ``_sum_*`` the sums over the first 0, 1, 2... of them. ``_slots`` has, for each of ``_size``
    equal parts of the cell's width and for the end, the number of points before it.
    """
    points = grid.home_cell(right.where(_usable(*map(F.col, _POINT))), *_POINT)
    points = points.withColumn("_n", grid.cells_in_row(F.col(_ROW))).withColumns({
        "_up": F.pmod((F.col("latitude") + 90.0) / grid.height, F.lit(1.0)) * BANDS,
        "_across": F.pmod((F.col("longitude") + 180.0) / (F.lit(360.0) / F.col("_n")), F.lit(1.0))})
    points = points.withColumn(_SALT, F.least(F.floor("_up"), F.lit(BANDS - 1)).cast("int")).repartition(parts, *keys)
    root = F.sqrt(F.count(F.lit(1)).over(Window.partitionBy(*keys, *by)))
    # Differences of running sums need finite ones, so points with other values get strips of their own.
    odd = F.lit(False)
    for name, kind in kinds.items():
        if kind.typeName() == "double":
            odd = odd | ~F.coalesce(F.abs(name) < float("inf"), F.lit(True))
    points = points.withColumn("_root", root).withColumns({
        "_size": F.ceil(F.col("_root") * SLOTS).cast("int"),
        "_strip": F.floor((F.col("_up") - F.col(_SALT)) * F.ceil(F.col("_root") * STRIPS)),
        "_odd": F.when(odd, F.monotonically_increasing_id())})
    points = points.withColumn("_slot", F.least(F.floor(F.col("_across") * F.col("_size")).cast("int"), F.col("_size") - 1))
    strip = [*keys, *by, "_n", "_size", "_strip", "_odd"]
    ordered = Window.partitionBy(*strip).orderBy("_slot")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumns(_unit_vector("_r", *_POINT)).select(
        *strip, "latitude", "_slot", F.struct(
            (F.row_number().over(ordered) - 1).alias("_before"),
            (F.col("_slot") - F.coalesce(F.lag("_slot").over(ordered), F.lit(-1))).alias("_gap"), "_rx", "_ry", "_rz",
            *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(f"_sum_{c}") for c, kind in kinds.items())).alias("_point"))
    rows = points.groupBy(*strip).agg(
        F.min("latitude").alias("_low"), F.max("latitude").alias("_high"), F.max("_slot").alias("_end"),
        F.sort_array(F.collect_list("_point")).alias("_points"))
    slots = F.flatten(F.transform("_points", lambda p: F.array_repeat(p["_before"], p["_gap"])))
    edges = {f"_{name}{i}": f(F.radians(edge)) for i, edge in enumerate(("_low", "_high"))
             for name, f in (("sin", F.sin), ("cos", F.cos))}
    return rows.select(
        *keys, *by, "_n", "_size", "_low", "_high", *(x.alias(name) for name, x in edges.items()),
        F.concat(slots, F.array_repeat(F.size("_points"), F.col("_size") - F.col("_end"))).alias("_slots"),
        *(F.col("_points")[f"_r{axis}"].alias(f"_r{axis}") for axis in "xyz"),
        *(F.concat(F.array(F.lit(0).cast(kind)), F.col("_points")[f"_sum_{name}"]).alias(f"_sum_{name}") for name, kind in kinds.items()))


def bounding_box(lat: float, lon: float, km: float, *,
                 lat_col: str = "latitude", lon_col: str = "longitude",
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Whether a row lies in a box around the circle of ``km`` around a point.

    The plain comparisons reach the Parquet reader, which skips row groups by
    their min/max statistics, if the condition stands before any aggregation
    or de-duplication.
    """
    dlat = math.degrees(km / radius_km) * (1 + CELL_PAD)
    cos_lat = math.cos(math.radians(lat))
    s = math.sin(km / radius_km)
    box = F.col(lat_col).between(lat - dlat, lat + dlat)
    if cos_lat > s and abs(lat) + dlat < 90:
        dlon = math.degrees(math.asin(s / cos_lat)) * (1 + CELL_PAD)
        if dlon < 180 and -180 <= lon - dlon and lon + dlon <= 180:
            box = box & F.col(lon_col).between(lon - dlon, lon + dlon)
    return box


def within_of_point(df: DataFrame, lat: float, lon: float, km: float, *,
                    lat_col: str = "latitude", lon_col: str = "longitude",
                    distance_col: str = "distance_km",
                    radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Rows of ``df`` within ``km`` of one fixed point, with their distance.

    The bounding box comes first; the exact haversine test follows on the survivors.
    """
    box = bounding_box(lat, lon, km, lat_col=lat_col, lon_col=lon_col, radius_km=radius_km)
    distance = haversine_km(F.lit(lat), F.lit(lon), F.col(lat_col), F.col(lon_col), radius_km)
    return (df.where(box)
            .withColumn(distance_col, distance)
            .where(F.col(distance_col) <= km))
