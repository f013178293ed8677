"""Batched shortest-path search between pairs of suppliers.

Runs a bidirectional breadth-first search (BFS) for all pairs in the same Spark jobs.
The search nodes, called *stops*, are the hubs of `tendertrace.operators.ties`. The two
directions can meet at a hub whose members form a clique, so reaching a high-degree address
from both ends finishes a search without expanding its members. Across other hubs they meet at a supplier.

The search state has one row per pair and stop, with a *visit* struct for each direction: the
distance (``hops``), the path of ids to the stop (``trail``) and the number of unexplored edges (``ahead``).
Pairs, stops and suppliers are encoded as integers to avoid shuffling strings in each iteration.

When work repeated across pairs would cost more than traversing the whole graph, the hot
endpoint or stop becomes a *landmark*: pair searches do not expand it, and share a single BFS
from it instead, as in the highway cover of Farhan, Wang, Lin and McKay (EDBT 2019).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.execution import (
    run_concurrently,
    materialize_with_metric,
    pin,
    pin_as_table,
    checkpoint_iteration,
)
from tendertrace.model import Graph
from tendertrace.operators.joins import (
    anti_join,
    among,
    find_common_items,
    grid_join,
    lookup,
    union_all,
)
from tendertrace.operators.ranking import get_first_per_key, with_ordinals
from tendertrace.operators.ties import build_address_memberships, is_evidence

# A step that explores more edges than this is wide. It is deferred while the opposite
# direction has a cheaper step, and distributed across all tasks when it does run.
WIDE_STEP = 512
# Estimated cost of a landmark BFS, in edge traversals per membership in the graph.
LANDMARK_COST = 4

_PAIR_KEYS = ("origin", "target")
_SEARCH_DIRECTIONS = ("out", "back")
# A search can only revisit a stop within this many hops, so older visits are evicted.
_VISIT_RETENTION = 4
# A stop id modulo 3 encodes its type: a clique hub, a hub linked to from outside, or a supplier.
_MUTUAL, _FACED, _SUPPLIER = range(3)


@dataclass(frozen=True)
class _SearchGraph:
    """Integer-encoded graph used by the path search.

    ``names`` maps each encoded ``supplier_id`` to its original id, ``name``, preserving sort order.
    ``stops`` has one row per supplier and stop.
    ``search_cost`` is the estimated number of edge traversals in a landmark BFS.
    """

    names: DataFrame
    stops: DataFrame
    search_cost: int

    @property
    def faced(self) -> DataFrame:
        """The stops adjacent to each ``supplier_id``, with their onward edge counts in ``ahead``."""
        return self.stops.filter("facing").select("supplier_id", "stop", "ahead")

    @property
    def exits(self) -> DataFrame:
        """The suppliers reachable ``via`` each stop that have onward edges."""
        return self.stops.filter("moves > 0").selectExpr("stop AS via", "supplier_id")


def find_shortest_paths(
    memberships: DataFrame, suppliers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one shortest ``path`` of ids, and its ``hops``, from each request's ``supplier_id`` to its ``target_id``.

    Requests whose endpoints are disconnected or missing from ``suppliers`` are omitted. Path length is unbounded.
    """
    request_pairs = requests.selectExpr(
        "request_id", "supplier_id AS origin", "target_id AS target"
    )
    pairs = request_pairs.select(*_PAIR_KEYS).distinct()
    network, indexed_pairs = run_concurrently(
        requests.sparkSession,
        lambda: _build_search_graph(memberships),
        lambda: with_ordinals(pairs.filter("origin <> target"), _PAIR_KEYS, "pair"),
    )
    ends = indexed_pairs.selectExpr(
        "*", "stack(2, origin, 'out', target, 'back') AS (name, side)"
    )
    ends = lookup(
        ends,
        ends.groupBy("name").count().join(network.names, "name"),
        ["name"],
        "inner",
    )
    ends, max_endpoint_count = materialize_with_metric(
        pin_as_table, ends.drop("name"), "coalesce(max(count), 0)"
    )

    search_ends, seeds = ends, []
    break_even = max(network.search_cost / WIDE_STEP, 1)
    if max_endpoint_count > break_even:
        is_hot_key = F.col("count") > break_even
        search_ends = anti_join(ends, ends.filter(is_hot_key), ["pair"])
        landmark_expr = f"3 * supplier_id + {_SUPPLIER} AS landmark"
        seeds.append(
            ends.filter(is_hot_key)
            .selectExpr(landmark_expr, "supplier_id", "true AS inside")
            .distinct()
        )
    half_paths, landmarks = _search_from_both_ends(search_ends, network)
    if landmarks:
        landmark_members = among(
            network.stops, union_all(*landmarks).toDF("stop"), ["stop"]
        )
        seeds.append(
            landmark_members.selectExpr("stop AS landmark", "supplier_id", "inside")
        )
    if seeds:
        half_paths = union_all(
            half_paths,
            _join_landmark_paths(
                ends, _search_from_landmarks(union_all(*seeds), network)
            ),
        )

    # Half-paths that meet at a supplier both end with it, so deduplicate; those that meet at a hub do not overlap.
    paths = half_paths.selectExpr(
        "pair", "array_distinct(concat(out, reverse(back))) AS path"
    ).dropna()
    paths = indexed_pairs.join(
        _decode_path_ids(
            get_first_per_key(paths, ["pair"], ["size(path)", "path"]), network
        ),
        "pair",
    )
    self_pairs = among(
        pairs.filter("origin = target"),
        suppliers.selectExpr("supplier_id AS origin"),
        ["origin"],
    )
    paths = paths.select(*_PAIR_KEYS, "path").union(
        self_pairs.selectExpr(*_PAIR_KEYS, "array(origin)")
    )
    return lookup(request_pairs, paths, _PAIR_KEYS, "inner").selectExpr(
        "request_id",
        "origin AS supplier_id",
        "target AS target_id",
        "size(path) - 1L AS hops",
        "path",
    )


def find_address_paths(graph: Graph, requests: DataFrame) -> DataFrame:
    """Run `find_shortest_paths` over shared addresses and manually entered links."""
    return find_shortest_paths(
        build_address_memberships(graph), graph.suppliers, requests
    )


def _build_search_graph(memberships: DataFrame) -> _SearchGraph:
    """Build the integer-encoded search graph from hub memberships.

    Two consecutive links within a clique hub reduce to one, so members with no other hub are never expanded.
    """
    hub_counts = memberships.groupBy(F.expr("supplier_id AS name")).agg(
        F.expr("count(*) AS n_hubs")
    )
    id_mapping = with_ordinals(hub_counts, ["name"], "supplier_id")
    members = pin(
        lookup(
            memberships.withColumnRenamed("supplier_id", "name"), id_mapping, ["name"]
        ).selectExpr(
            "supplier_id",
            "hub",
            f"if(inside AND facing, {_MUTUAL}, {_FACED}) AS sort",
            "inside",
            "facing",
            "if(inside, n_hubs - int(facing), 0) AS moves",
        )
    )
    totals = members.groupBy("hub", "sort").agg(
        F.expr("sum(moves) AS all_moves"), F.expr("count(*) AS size")
    )
    totals = pin_as_table(
        totals.filter("size > 1").selectExpr(
            "*", "3 * monotonically_increasing_id() + sort AS stop"
        )
    )
    hub_stops = lookup(members, totals, ["hub", "sort"], "inner").selectExpr(
        "supplier_id", "stop", "inside", "facing", "moves", "all_moves - moves AS ahead"
    )
    supplier_stops = (
        members.filter("NOT facing")
        .selectExpr("supplier_id", f"3 * supplier_id + {_SUPPLIER}")
        .distinct()
    )
    stops, n_rows = materialize_with_metric(
        pin_as_table,
        hub_stops.union(supplier_stops.selectExpr("*", "false", "true", "0L", "0L")),
    )
    return _SearchGraph(id_mapping.drop("n_hubs"), stops, LANDMARK_COST * n_rows)


def _decode_path_ids(paths: DataFrame, network: _SearchGraph) -> DataFrame:
    """Map the encoded ids in each pair's ``path`` back to the original supplier ids."""
    path_nodes = paths.selectExpr("pair", "posexplode(path) AS (place, supplier_id)")
    ordered_path = F.expr("sort_array(collect_list(struct(place, name))).name AS path")
    return (
        lookup(path_nodes, network.names, ["supplier_id"])
        .groupBy("pair")
        .agg(ordered_path)
    )


def _search_from_both_ends(
    ends: DataFrame, network: _SearchGraph
) -> tuple[DataFrame, list[DataFrame]]:
    """Run bidirectional BFS and return each pair's ``out`` and ``back`` half-paths, plus the new landmark stops."""
    initial_exprs = (
        _build_visit_expr(side, f"side = '{side}'", "0", "array(supplier_id)", "ahead")
        for side in _SEARCH_DIRECTIONS
    )
    visits = ends.join(network.faced, "supplier_id").selectExpr(
        "pair", "stop", *initial_exprs
    )
    states, landmarks = [], []
    is_wide, cumulative_step_size = False, 0
    while True:
        state = _prune_search_state(
            _assess(visits, cumulative_step_size > WIDE_STEP**2)
        )
        state, max_step_size = materialize_with_metric(
            pin_as_table, state, "max(step_size)"
        )
        states.append(state)
        if max_step_size is None:
            meeting_candidates = union_all(*states).filter(f"stop % 3 <> {_FACED}")
            return (
                meeting_candidates.selectExpr(
                    "pair", "out.trail AS out", "back.trail AS back"
                ),
                landmarks,
            )
        is_wide = is_wide or max_step_size > WIDE_STEP
        cumulative_step_size = cumulative_step_size + max_step_size
        active_state = state.filter("step_size IS NOT NULL")
        frontier = _departures(active_state)
        if is_wide:
            stop_costs = frontier.groupBy("via").agg(
                F.expr("sum(nvl(out.ahead, 0) + nvl(back.ahead, 0)) AS cost")
            )
            hot_stops = pin_as_table(
                stop_costs.filter(F.col("cost") > network.search_cost).select("via")
            )
            landmarks += [] if hot_stops.isEmpty() else [hot_stops]
        if landmarks:
            frontier = anti_join(frontier, union_all(*landmarks), ["via"])
        # A landmark can block a link in one direction only, so evicting old visits could cause an infinite loop.
        visits = union_all(
            _expand_frontier(frontier, network, is_wide),
            _carry_over_visits(active_state, forget=not landmarks),
        )


def _build_visit_expr(
    side: str, condition: str, hops: str, trail: str, ahead: str
) -> str:
    return f"CASE WHEN {condition} THEN struct({hops} AS hops, {trail} AS trail, {ahead} AS ahead) END AS {side}"


def _assess(visits: DataFrame, vast: bool) -> DataFrame:
    """Keep the shortest visit per stop and direction, and compute each pair's next ``step_size`` limit.

    ``step_size`` is null once the directions meet or either frontier is exhausted. Unless ``vast``
    is set (some search is too large for one task), a single shuffle by pair is enough. This also
    co-locates a pair's paths, which compress well because they share prefixes.
    """
    metrics = {
        "met": F.expr(
            f"bool_or(out IS NOT NULL AND back IS NOT NULL AND stop % 3 <> {_FACED})"
        )
    }
    for side in _SEARCH_DIRECTIONS:
        metrics |= {
            f"{side}_ahead": F.expr(f"sum({side}.ahead)"),
            f"{side}_hops": F.expr(f"max({side}.hops)"),
        }

    by_stop = (visits if vast else visits.repartition("pair")).groupBy("pair", "stop")
    best_visits = by_stop.agg(
        *(F.expr(f"min({side}) AS {side}") for side in _SEARCH_DIRECTIONS)
    )
    if vast:
        pair_metrics = best_visits.groupBy("pair").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        state = lookup(best_visits, pair_metrics, ["pair"])
    else:
        pair_window = Window.partitionBy("pair")
        state = best_visits.withColumns(
            {name: metric.over(pair_window) for name, metric in metrics.items()}
        )
    is_active = "NOT met AND out_ahead > 0 AND back_ahead > 0"
    step_size = f"greatest(least(out_ahead, back_ahead), {WIDE_STEP})"
    return state.selectExpr(
        "*", f"CASE WHEN {is_active} THEN {step_size} END AS step_size"
    )


def _prune_search_state(state: DataFrame) -> DataFrame:
    """Keep the stops reached from both directions and the rows that active pairs still need.

    A clique hub with no unexplored edges is a dead end. The opposite search could only enter or
    leave through the same supplier, so the two would meet at the previous stop.
    """
    is_useful = " OR ".join(
        f"{side}.hops = 0 OR {side}.ahead > 0 OR {side}.hops < {side}_hops"
        for side in _SEARCH_DIRECTIONS
    )
    is_needed = f"step_size IS NOT NULL AND (stop % 3 <> {_MUTUAL} OR {is_useful})"
    return state.filter(f"out IS NOT NULL AND back IS NOT NULL OR {is_needed}")


def _departures(state: DataFrame) -> DataFrame:
    """Select the frontier to expand: visits with unexplored edges, in each direction that fits within ``step_size``."""
    frontier_exprs = (
        f"if({side}_ahead <= step_size AND {side}.ahead > 0, {side}, NULL) AS {side}"
        for side in _SEARCH_DIRECTIONS
    )
    return state.selectExpr("pair", "stop AS via", *frontier_exprs).dropna(
        "all", subset=_SEARCH_DIRECTIONS
    )


def _expand_frontier(
    frontier: DataFrame, network: _SearchGraph, is_wide: bool
) -> DataFrame:
    """Advance the frontier by one hop and return the new visits."""
    if is_wide:
        reached = grid_join(frontier, network.exits, ["via"]).groupBy(
            "pair", "supplier_id"
        )
        reached = pin_as_table(
            reached.agg(*(F.min(side).alias(side) for side in _SEARCH_DIRECTIONS))
        )
        expanded = grid_join(reached, network.faced, ["supplier_id"])
    else:
        expanded = (
            frontier.join(network.exits, "via")
            .join(network.faced, "supplier_id")
            .filter("stop <> via")
        )
    visit_exprs = (
        _build_visit_expr(
            side,
            f"{side} IS NOT NULL",
            f"{side}.hops + 1",
            f"array_append({side}.trail, supplier_id)",
            "ahead",
        )
        for side in _SEARCH_DIRECTIONS
    )
    return expanded.selectExpr("pair", "stop", *visit_exprs)


def _carry_over_visits(state: DataFrame, forget: bool) -> DataFrame:
    """Carry visits into the next iteration, setting ``ahead`` to 0 on those just expanded.

    With ``forget``, evict old visits and keep ``trail`` only on the latest ones, since
    directions that have not met can only meet at their latest visits or beyond.
    """

    def build_carry_over_expr(side: str) -> str:
        is_retained = (
            f"{side}.hops > {side}_hops - {_VISIT_RETENTION}"
            if forget
            else f"{side} IS NOT NULL"
        )
        trail = (
            f"if({side}.hops = {side}_hops, {side}.trail, NULL)"
            if forget
            else f"{side}.trail"
        )
        return _build_visit_expr(
            side,
            is_retained,
            f"{side}.hops",
            trail,
            f"if({side}_ahead <= step_size, 0, {side}.ahead)",
        )

    return state.selectExpr(
        "pair", "stop", *map(build_carry_over_expr, _SEARCH_DIRECTIONS)
    ).dropna("all", subset=_SEARCH_DIRECTIONS)


def _search_from_landmarks(seeds: DataFrame, network: _SearchGraph) -> DataFrame:
    """Run BFS from each ``landmark`` and return every connected supplier's shortest ``trail`` to it.

    Suppliers ``inside`` a landmark and those only linked to it from outside seed separate searches.
    """
    search_keys = ["landmark", "inside"]
    members = network.stops.filter("inside").select("stop", "supplier_id")
    levels = []
    frontier = seeds.selectExpr("*", "array(supplier_id) AS trail", "0 AS hops")
    while True:
        level, n_rows = checkpoint_iteration(frontier, len(levels))
        levels.append(level)
        if n_rows == 0:
            return union_all(*levels)
        stop_visits = lookup(network.faced, level, ["supplier_id"], "inner").select(
            *search_keys, "stop", "trail", "hops"
        )
        neighbours = lookup(
            members,
            get_first_per_key(stop_visits, [*search_keys, "stop"], ["trail"]),
            ["stop"],
            "inner",
        )
        neighbours = neighbours.selectExpr(
            *search_keys,
            "supplier_id",
            "array_prepend(trail, supplier_id) AS trail",
            "hops + 1 AS hops",
        )
        # Links are undirected, so already visited neighbours can only be in the last two levels.
        shortest = get_first_per_key(
            union_all(*levels[-2:], neighbours),
            [*search_keys, "supplier_id"],
            ["hops", "trail"],
        )
        frontier = shortest.filter(f"hops = {len(levels)}")


def _join_landmark_paths(ends: DataFrame, landmark_paths: DataFrame) -> DataFrame:
    """Return the ``out`` and ``back`` half-paths from each pair's endpoints to each landmark.

    For a two-sided landmark, the half-paths end on opposite sides.
    """
    crossing = F.expr(
        f"landmark % 3 = {_FACED} AND inside = (side = 'out') AS crossing"
    )
    path_aggs = (
        F.expr(f"min(trail) FILTER (WHERE side = '{side}') AS {side}")
        for side in _SEARCH_DIRECTIONS
    )
    endpoint_paths = lookup(ends, landmark_paths, ["supplier_id"], "inner")
    return (
        endpoint_paths.groupBy("pair", "landmark", crossing)
        .agg(*path_aggs)
        .select("pair", *_SEARCH_DIRECTIONS)
    )


def with_evidence(paths: DataFrame, ties: DataFrame) -> DataFrame:
    """Add an ``evidence`` array with the sorted, comma-separated kinds of each link in ``path``."""
    paths = pin(paths)
    edges = paths.selectExpr(
        "request_id", "path", "posexplode(slice(path, 2, size(path))) AS (step, dst)"
    )
    edges = edges.selectExpr("request_id", "step", "path[step] AS src", "dst")
    shared_hubs = find_common_items(edges.select("src", "dst").distinct(), ties, "hub")
    shared_hubs = among(
        shared_hubs,
        ties.filter("inside").selectExpr("supplier_id AS dst", "hub"),
        ["dst", "hub"],
    )
    kinds = (
        shared_hubs.join(
            ties.filter("facing").selectExpr("supplier_id AS src", "hub", "kind"),
            ["src", "hub"],
        )
        .filter(is_evidence())
        .groupBy("src", "dst")
        .agg(F.expr("array_join(sort_array(collect_set(kind)), ',') AS kinds"))
    )
    ordered_evidence = F.expr(
        "sort_array(collect_list(struct(step, kinds))).kinds AS evidence"
    )
    evidence = (
        lookup(edges, kinds, ["src", "dst"]).groupBy("request_id").agg(ordered_evidence)
    )
    return paths.join(evidence, "request_id", "left").withColumn(
        "evidence", F.expr("coalesce(evidence, array())")
    )


def with_path_names(paths: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add a ``chain`` array with the supplier names along each ``path``, preserving nulls."""
    request_cols = paths.drop("path").columns
    path_nodes = paths.selectExpr(*request_cols, "posexplode(path) AS (place, id)")
    return (
        lookup(
            path_nodes,
            suppliers.selectExpr("supplier_id AS id", "supplier AS name"),
            ["id"],
        )
        .groupBy(*request_cols)
        .agg(F.expr("sort_array(collect_list(struct(place, id, name))) AS visits"))
        .selectExpr(*request_cols, "visits.id AS path", "visits.name AS chain")
    )


def explode_path_edges(paths: DataFrame, addresses: DataFrame) -> DataFrame:
    """Explode each path into edges numbered by ``step``, with the ``kind`` of evidence for each."""
    edges = (
        paths.filter("hops > 0")
        .selectExpr(
            "request_id", "hops", "path", "explode(sequence(1, size(path) - 1)) AS step"
        )
        .selectExpr(
            "request_id",
            "CAST(step AS bigint) AS step",
            "hops",
            "path[step - 1] AS src",
            "path[step] AS dst",
        )
    )
    enriched = lookup(edges, addresses.toDF("src", "src_address"), ["src"])
    enriched = lookup(enriched, addresses.toDF("dst", "dst_address"), ["dst"])
    return enriched.selectExpr(
        *edges.columns,
        "if(src_address = dst_address, 'same_address', 'hand_entered') AS kind",
    )
