"""Pure-Python reference models of the built-in queries, sharing no code with them or their SQL.

Each public method of ``RegisterModel`` returns the expected rows for the query of the same name.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from itertools import combinations, groupby, permutations
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import brute

START = datetime(2024, 1, 1, tzinfo=UTC)
EARLIEST = datetime.min.replace(tzinfo=UTC)
SCREENING_DAY = date(2025, 12, 31)
THREE_DAYS = timedelta(hours=72)


def round_share(share: float) -> float:
    return round(share, 9)


def finite(share: float | None) -> float:
    return share if share is not None and math.isfinite(share) else 0.0


def group_pairs_by_side(pairs: dict, side: int) -> dict[int, dict]:
    """Group pair values by holder (side 0) or company (side 1), then by the other party."""
    grouped = defaultdict(dict)
    for pair, value in pairs.items():
        grouped[pair[side]][pair[1 - side]] = value
    return grouped


def trace_ultimate_parents(parents: dict[int, tuple]) -> dict[int, tuple]:
    """Resolve each company's (parent, share) to (ultimate parent, hops, cumulative share)."""
    result = {}
    for company in parents:
        node, hops, share = company, 0, 1.0
        while node in parents and hops <= len(parents):
            node, hops, share = parents[node][0], hops + 1, share * parents[node][1]
        result[company] = (None, None, None) if node in parents else (node, hops, share)
    return result


def after(reports: list[tuple], changes: list) -> list[tuple]:
    latest = {(change.party_id, change.child_id): change for change in changes}
    upserts = [
        (*pair, c.relations_value)
        for pair, c in latest.items()
        if c.change_kind == "set"
    ]
    return [report for report in reports if report[:2] not in latest] + upserts


def compute_periods(reports: list[tuple], changes: list, get_pairs) -> list[tuple]:
    """Return the contiguous validity periods of the pairs ``get_pairs`` finds in each snapshot."""
    edges = {report[:2] for report in reports} | {
        (c.party_id, c.child_id) for c in changes
    }
    adjacency = brute.build_adjacency(edges)
    periods = []
    for holder in adjacency:
        reachable = brute.shortest_distances(adjacency, [holder])
        subgraph_reports = [report for report in reports if report[0] in reachable]
        subgraph_changes = [
            change for change in changes if change.party_id in reachable
        ]
        valid_from = {}
        for as_of in sorted(
            {START, *(max(change.effective_at, START) for change in subgraph_changes)}
        ):
            active = get_pairs(
                holder,
                after(
                    subgraph_reports,
                    [c for c in subgraph_changes if c.effective_at <= as_of],
                ),
            )
            periods += [
                (*pair, valid_from.pop(pair), as_of)
                for pair in valid_from.keys() - active
            ]
            valid_from = dict.fromkeys(active, as_of) | valid_from
        periods += [(*pair, start, None) for pair, start in valid_from.items()]
    return periods


def compute_owner_periods(
    reports: list[tuple], changes: list, persons: set[int]
) -> list[tuple]:
    def get_owner_pairs(holder: int, snapshot: list[tuple]) -> set[tuple]:
        totals = brute.closure(snapshot) if holder in persons else {}
        return {
            (b, a)
            for (a, b), total in totals.items()
            if a == holder and round_share(total) > 0.25
        }

    return compute_periods(reports, changes, get_owner_pairs)


def compute_sale_impacts(reports: list[tuple], persons: set[int]) -> list[tuple]:
    adjacency = brute.build_adjacency(report[:2] for report in reports)
    impacts = []
    for person in persons & adjacency.keys():
        reachable = brute.shortest_distances(adjacency, [person])
        subgraph_reports = [report for report in reports if report[0] in reachable]
        totals = group_pairs_by_side(brute.closure(subgraph_reports), 0)[person]
        owned = {
            company: total
            for company, total in totals.items()
            if round_share(total) > 0.25
        }
        for stake in {report[:2] for report in subgraph_reports} if owned else ():
            remaining = brute.closure(
                [report for report in subgraph_reports if report[:2] != stake]
            )
            rows = [
                (c, person, *stake, s, remaining.get((person, c), 0.0))
                for c, s in owned.items()
            ]
            impacts += [row for row in rows if round_share(row[-1]) <= 0.25]
    return impacts


def simulate_failures(stakes: dict, equity: dict[int, int]) -> list[tuple]:
    holders = group_pairs_by_side(stakes, 1)
    failures = []
    for trigger in equity:
        waves, losses, frontier = {trigger: 0}, Counter(), [trigger]
        while frontier:
            for company in frontier:
                losses.update(
                    {h: s * equity[company] for h, s in holders[company].items()}
                )
            exposed = (h for h in losses if h in equity and h not in waves)
            frontier = [h for h in exposed if round_share(losses[h] / equity[h]) >= 1]
            waves |= dict.fromkeys(frontier, max(waves.values()) + 1)
        failures += [
            (trigger, party, wave, losses[party])
            for party, wave in waves.items()
            if wave
        ]
    return failures


class RegisterModel:
    def __init__(self, register_dir: str):
        self._folder = register_dir

    @cache
    def _table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
        for row in rows:
            row |= {
                k: v.replace(tzinfo=UTC)
                for k, v in row.items()
                if isinstance(v, datetime)
            }
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def _rows(self) -> list[tuple]:
        rows = (
            (r.party_id, r.child_id, r.relations_value)
            for r in self._table("relations")
        )
        return [row for row in rows if None not in row[:2]]

    @cached_property
    def _reports(self) -> list[tuple]:
        return [row for row in self._rows if row[0] != row[1]]

    @cached_property
    def _direct(self) -> dict:
        sums = defaultdict(float)
        for holder, company, share in self._reports:
            sums[holder, company] += finite(share)
        return dict(sums)

    @cached_property
    def _totals(self) -> dict:
        return brute.closure(self._reports)

    @cached_property
    def _top_totals(self) -> dict[int, dict]:
        owners = group_pairs_by_side(self._totals, 1)
        return {
            c: {h: s for h, s in shares.items() if h not in owners}
            for c, shares in owners.items()
        }

    @cached_property
    def _latest(self) -> dict:
        latest = {}
        for r in self._table("relations"):
            pair = (r.party_id, r.child_id)
            report = (r.reported_on or date.min, r.relations_value)
            if pair in self._direct and 0 < finite(r.relations_value) <= 1:
                latest[pair] = max(latest.get(pair, report), report)
        return latest

    @cached_property
    def _stakes(self) -> dict:
        shares = {pair: share for pair, (_, share) in self._latest.items()}
        share_sums = {
            company: sum(owners.values())
            for company, owners in group_pairs_by_side(shares, 1).items()
        }
        return {
            pair: share / max(share_sums[pair[1]], 1) for pair, share in shares.items()
        }

    @cached_property
    def _traced(self) -> dict[int, dict]:
        by_company = group_pairs_by_side(self._stakes, 1)
        shares = brute.solve_integrated_ownership(self._stakes)
        return group_pairs_by_side(
            {
                pair: share
                for pair, share in shares.items()
                if pair[0] not in by_company
            },
            1,
        )

    @cached_property
    def _votes(self) -> dict:
        sums = defaultdict(Decimal)
        rows = self._table("voting_rights")
        for company, holder, _, share in {tuple(vars(row).values()) for row in rows}:
            if None not in (company, holder, share) and company != holder and share > 0:
                sums[holder, company] += share
        return dict(sums)

    @cached_property
    def _changes(self) -> list:
        deduplicated = {
            change.change_id: change for change in self._table("relation_changes")
        }.values()
        with_ids = (
            change
            for change in deduplicated
            if None not in (change.party_id, change.child_id)
        )
        valid = (change for change in with_ids if change.change_kind in ("set", "end"))
        return sorted(valid, key=lambda change: (change.effective_at, change.change_id))

    @cached_property
    def _accounts(self) -> dict:
        filings = sorted(
            self._table("annual_accounts"), key=lambda r: (r.filed_on, r.filing_id)
        )
        return {
            r.party_id: r
            for r in filings
            if r.fiscal_year == 2023 and r.party_id is not None
        }

    @cache
    def _party(self, column: str) -> defaultdict:
        values = {r.party_id: getattr(r, column) for r in self._table("parties")}
        return defaultdict(lambda: None, values)

    @cached_property
    def _persons(self) -> set[int]:
        return {
            party
            for party, kind in self._party("party_kind").items()
            if kind == "person"
        }

    @cached_property
    def _offshore(self) -> dict[str, bool]:
        return {
            r.jurisdiction_code: r.is_offshore for r in self._table("jurisdictions")
        }

    def _listed(self, as_of: date) -> list:
        entries = (r for r in self._table("watchlist") if r.party_id is not None)
        return [
            r for r in entries if r.listed_on <= as_of < (r.delisted_on or date.max)
        ]

    def _figure(self, party: int, column: str) -> int:
        return getattr(self._accounts.get(party), column, None) or 0

    def party_list(self):
        holdings = group_pairs_by_side(self._direct, 0)
        holders = group_pairs_by_side(self._direct, 1)
        ids = {
            n for r in self._table("relations") for n in (r.party_id, r.child_id)
        } - {None}
        known_ids = {r.party_id for r in self._table("parties")}
        return [(n, len(holdings[n]), len(holders[n]), n in known_ids) for n in ids]

    def direct_holdings(self):
        counts = Counter(report[:2] for report in self._reports)
        return {pair: (counts[pair], share) for pair, share in self._direct.items()}

    def clean_holdings(self):
        return self._stakes

    def relation_quality_report(self):
        rows = self._table("relations")
        known_ids = {None, *(r.party_id for r in self._table("parties"))}
        shares = [r.relations_value for r in rows]
        return {
            "null_id": len(rows) - len(self._rows),
            "null_share": shares.count(None),
            "zero_share": shares.count(0),
            "out_of_range": sum(
                share is not None and not 0 <= share <= 1 for share in shares
            ),
            "self_holding": len(self._rows) - len(self._reports),
            "repeated_row": len(rows) - len(set(map(repr, rows))),
            "repeated_pair": len(self._rows) - len({row[:2] for row in self._rows}),
            "unknown_party": sum(
                not {r.party_id, r.child_id} <= known_ids for r in rows
            ),
            "person_held": sum(r.child_id in self._persons for r in rows),
        }

    def share_sum_check(self):
        by_company = defaultdict(list)
        for r in self._table("relations"):
            by_company[r.child_id].append(r.relations_value)
        for company, shares in by_company.items():
            total = sum(map(finite, shares))
            unknown_count = sum(finite(share) != share for share in shares)
            if company is not None and not 0.999 <= round_share(total) <= 1.001:
                yield company, "over" if total > 1 else "under", total, len(
                    shares
                ), unknown_count

    def relation_changes_merge(self):
        return after(self._rows, self._changes)

    def ownership_closure(self):
        return self._totals

    parquet_ownership_job = closure_restart_job = ownership_closure

    def command_line_job(self):
        rows = self._table("voting_rights")
        return brute.closure(
            [(r.holder_no, r.company_no, float(r.vote_share or 0)) for r in rows]
        )

    def closure_incremental_refresh(self):
        return brute.closure(self.relation_changes_merge())

    stream_ownership_closure = closure_incremental_refresh

    def closure_snapshot_backfill(self):
        for day in (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1)):
            snapshot = after(
                self._rows, [c for c in self._changes if c.effective_at.date() < day]
            )
            yield from (
                (day, *pair, total) for pair, total in brute.closure(snapshot).items()
            )

    def deduplicated_closure(self):
        return brute.closure([(*pair, share) for pair, share in self._stakes.items()])

    def merged_party_closure(self):
        first_id_by_key = {}
        canonical_ids = {}
        sums = defaultdict(float)
        for r in sorted(self._table("parties"), key=lambda r: r.party_id):
            match_fields = r.born_on, r.jurisdiction_code
            if r.party_kind == "person" and None not in (*match_fields, r.party_name):
                name = re.sub("[ \t]+", " ", r.party_name).strip(" ").lower()
                canonical_ids[r.party_id] = first_id_by_key.setdefault(
                    (name, *match_fields), r.party_id
                )
        for (a, b), share in self._direct.items():
            sums[canonical_ids.get(a, a), canonical_ids.get(b, b)] += share
        return brute.closure([(*pair, share) for pair, share in sums.items()])

    def closure_diff_report(self):
        def round_for_display(share: float) -> float:
            return float(
                Decimal(repr(round_share(share))).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )

        old, new = (
            {pair: round_for_display(share) for pair, share in totals.items()}
            for totals in (self._totals, self.closure_incremental_refresh())
        )
        for pair in old.keys() | new.keys():
            kind = (
                "added"
                if pair not in old
                else "removed" if pair not in new else "changed"
            )
            if old.get(pair) != new.get(pair):
                yield *pair, kind, old.get(pair), new.get(pair)

    def circular_self_ownership(self):
        sums = defaultdict(lambda: [0.0, 0.0])
        for holder, company, share in self._rows:
            if holder == company:
                sums[company][0] += finite(share)
            elif (company, holder) in self._totals:
                sums[company][1] += finite(share) * self._totals[company, holder]
        return [(party, *shares) for party, shares in sums.items()]

    def result_release_job(self):
        descendants = group_pairs_by_side(self._totals, 0)
        ancestors = group_pairs_by_side(self._totals, 1)
        for (a, b), (count, share) in self.direct_holdings().items():
            if count > 1 or not 0 < share <= 1:
                affected = [
                    descendants[p][t]
                    for p in {a, *ancestors[a]}
                    for t in {b, *descendants[b]} - {p}
                ]
                yield a, b, len(affected), sum(
                    not 0 <= round_share(total) <= 1 for total in affected
                )

    def beneficial_owners(self):
        for (holder, company), total in self._totals.items():
            if holder in self._persons and round_share(total) > 0.25:
                direct = self._direct.get((holder, company), 0.0)
                yield company, holder, total, direct, round_share(direct) <= 0.25

    def stake_sale_impact(self):
        return compute_sale_impacts(self._reports, self._persons)

    def beneficial_owner_periods(self):
        return compute_owner_periods(self._reports, self._changes, self._persons)

    def failure_contagion(self):
        equity = {party: self._figure(party, "equity") for party in self._accounts}
        return simulate_failures(
            self._stakes, {party: value for party, value in equity.items() if value > 0}
        )

    def top_owners(self):
        for company, owners in self._top_totals.items():
            ranked = sorted(
                owners.items(), key=lambda item: (-round_share(item[1]), item[0])
            )
            yield from (
                (company, rank, *owner) for rank, owner in enumerate(ranked[:3], 1)
            )

    def ownership_transparency(self):
        for company, owners in self._top_totals.items():
            sums = [0.0, 0.0, 0.0]
            for holder, share in owners.items():
                sums[
                    {"person": 0, "state": 1}.get(self._party("party_kind")[holder], 2)
                ] += share
            yield company, *sums, round_share(sums[0] + sums[1]) < 0.75

    def look_through_revenue(self):
        revenue = {
            party: r.revenue
            for party, r in self._accounts.items()
            if r.revenue is not None
        }
        for holder, holdings in group_pairs_by_side(self._totals, 0).items():
            weighted_revenues = [
                share * revenue[c] for c, share in holdings.items() if c in revenue
            ]
            yield holder, len(holdings), len(weighted_revenues), math.fsum(
                weighted_revenues
            )

    def foreign_ownership_rollup(self):
        jurisdiction = self._party("jurisdiction_code")
        groups = defaultdict(list)
        for company, owners in self._top_totals.items():
            if (domicile := jurisdiction[company]) in self._offshore:
                foreign_codes = self._offshore.keys() - {domicile}
                share = math.fsum(
                    s
                    for holder, s in owners.items()
                    if jurisdiction[holder] in foreign_codes
                )
                groups["sector", domicile, self._party("sector")[company]].append(share)
                groups["jurisdiction", domicile, None].append(share)
                groups["all", None, None].append(share)
        for key, shares in groups.items():
            yield *key, len(shares), sum(
                round_share(share) > 0.5 for share in shares
            ), sum(shares) / len(shares)

    def related_companies(self):
        common_shares = defaultdict(list)
        for holdings in group_pairs_by_side(
            {row[:2]: row[2] for row in self.beneficial_owners()}, 1
        ).values():
            for a, b in combinations(sorted(holdings), 2):
                common_shares[a, b].append(min(holdings[a], holdings[b]))
        return {
            pair: (len(shares), sum(shares)) for pair, shares in common_shares.items()
        }

    def co_investor_pairs(self):
        majority_flags = defaultdict(list)
        for shares in group_pairs_by_side(
            {p: s for p, s in self._stakes.items() if round_share(s) >= 0.05}, 1
        ).values():
            for a, b in combinations(sorted(shares), 2):
                majority_flags[a, b].append(
                    round_share(max(shares[a], shares[b]))
                    <= 0.5
                    < round_share(shares[a] + shares[b])
                )
        return {
            pair: (len(flags), sum(flags))
            for pair, flags in majority_flags.items()
            if len(flags) > 1
        }

    def ultimate_parents(self):
        parents = {
            b: (a, share)
            for (a, b), share in self._stakes.items()
            if round_share(share) > 0.5
        }
        return [
            (company, parents[company][0], *trace)
            for company, trace in trace_ultimate_parents(parents).items()
        ]

    def change_of_control(self):
        old = {pair: (EARLIEST, *report) for pair, report in self._latest.items()}
        new = dict(old)
        for c in self._changes:
            new.pop((c.party_id, c.child_id), None)
            if c.change_kind == "set" and c.party_id != c.child_id:
                new[c.party_id, c.child_id] = (
                    c.effective_at,
                    date.min,
                    finite(c.relations_value),
                )
        old_parents, new_parents = {}, {}
        for parents, snapshot in (old_parents, old), (new_parents, new):
            for _, (a, b) in sorted(
                (r, pair)
                for pair, r in snapshot.items()
                if 0.5 < round_share(r[2]) <= 1
            ):
                parents[b] = a, 1
        roots = [
            {c: trace[0] for c, trace in trace_ultimate_parents(p).items()}
            for p in (old_parents, new_parents)
        ]
        for c in old_parents.keys() | new_parents.keys():
            root_pair = old_root, new_root = roots[0].get(c), roots[1].get(c)
            if c not in old_parents or c not in new_parents:
                yield c, *root_pair, "acquired" if c in new_parents else "released"
            elif old_root != new_root and None in root_pair:
                yield c, *root_pair, (
                    "entered_circle" if new_root is None else "left_circle"
                )
            elif old_root != new_root:
                yield c, *root_pair, (
                    "carried" if old_parents[c] == new_parents[c] else "sold"
                )

    def group_consolidation(self):
        groups = defaultdict(dict)
        for company, _, root, _, share in self.ultimate_parents():
            if root is not None:
                groups[root] |= {root: 1.0, company: share}
        for root, members in groups.items():
            sums = (
                sum(self._figure(m, column) for m in members)
                for column in ("revenue", "employees")
            )
            equity = math.fsum(
                share * self._figure(m, "equity") for m, share in members.items()
            )
            yield root, len(members), len(
                members.keys() & self._accounts
            ), *sums, equity

    def joint_control(self):
        votes = group_pairs_by_side(self._votes, 0)
        for holder in list(votes):
            controlled, previous = set(), None
            while controlled != previous:
                pooled_votes = sum(
                    (Counter(votes[party]) for party in {holder, *controlled}),
                    Counter(),
                )
                previous = controlled
                controlled = {
                    company for company, share in pooled_votes.items() if share > 0.5
                } - {holder}
            yield from (
                (holder, c, pooled_votes[c], votes[holder].get(c, 0) > 0.5)
                for c in controlled
            )

    def weakest_link_control(self):
        max_bottleneck = defaultdict(Decimal)
        for path, _ in brute.enumerate_simple_chains(self._votes):
            bottleneck = min(self._votes[pair] for pair in zip(path, path[1:]))
            max_bottleneck[path[0], path[-1]] = max(
                max_bottleneck[path[0], path[-1]], bottleneck
            )
        return max_bottleneck

    def voting_capital_gap(self):
        capital = self.deduplicated_closure()
        votes = brute.closure(
            [(*pair, float(share)) for pair, share in self._votes.items()]
        )
        rows = ((*pair, total, capital.get(pair, 0.0)) for pair, total in votes.items())
        return [row for row in rows if round_share(row[2] - row[3]) > 0.1]

    def watchlist_ownership(self):
        listed_ids = {entry.party_id for entry in self._listed(SCREENING_DAY)}
        for c, owners in group_pairs_by_side(
            {p: s for p, s in self._totals.items() if p[0] in listed_ids}, 1
        ).items():
            yield c, len(owners), sum(owners.values()), min(
                (-round_share(s), h) for h, s in owners.items()
            )[1]

    def watchlist_blocking(self):
        waves = {entry.party_id: 0 for entry in self._listed(SCREENING_DAY)}
        while True:
            blocked = group_pairs_by_side(
                {p: s for p, s in self._stakes.items() if p[0] in waves}, 1
            )
            frontier = {
                c
                for c, shares in blocked.items()
                if round_share(sum(shares.values())) >= 0.5
            } - waves.keys()
            if not frontier:
                return [
                    (p, wave, math.fsum(blocked[p].values()))
                    for p, wave in waves.items()
                ]
            waves |= dict.fromkeys(frontier, max(waves.values()) + 1)

    def offshore_round_trips(self):
        jurisdiction = self._party("jurisdiction_code")
        descendants = group_pairs_by_side(self._totals, 0)
        for a, b in self._totals:
            if (
                jurisdiction[a] == jurisdiction[b]
                and self._offshore.get(jurisdiction[a]) is False
            ):
                if conduits := [
                    n
                    for n in descendants[a]
                    if self._offshore.get(jurisdiction[n]) and b in descendants[n]
                ]:
                    yield a, b, jurisdiction[a], len(conduits), min(conduits)

    def ownership_charts(self):
        holders = group_pairs_by_side(self._direct, 1)
        for subject in {r.party_id for r in self._table("party_reviews")}:
            for company, hops in brute.shortest_distances(holders, [subject]).items():
                yield from (
                    (subject, h, company, s, hops + 1)
                    for h, s in holders[company].items()
                )

    def cross_holding_rings(self):
        components = brute.strongly_connected_components(self._direct)
        for node, component in components.items():
            external_holders = {
                a
                for a, b in self._direct
                if components.get(b) == component != components.get(a)
            }
            yield node, component, [*components.values()].count(component), len(
                external_holders
            )

    def ownership_tiers(self):
        components = brute.strongly_connected_components(self._direct)
        parents = brute.build_adjacency(
            (components.get(b, b), components.get(a, a)) for a, b in self._direct
        )

        @cache
        def get_tier(component: int) -> int:
            return max(
                (get_tier(parent) + 1 for parent in parents[component] - {component}),
                default=0,
            )

        return [
            (n, components.get(n, n), get_tier(components.get(n, n)))
            for n in brute.get_nodes(self._direct)
        ]

    def understated_ownership(self):
        path_shares = defaultdict(list)
        totals = self.deduplicated_closure()
        for path, share in brute.enumerate_simple_chains(self._stakes):
            path_shares[path[0], path[-1]].append(share)
        rows = (
            (*pair, totals[pair], sum(shares), len(shares))
            for pair, shares in path_shares.items()
        )
        return [row for row in rows if round_share(row[3] - row[2]) > 0.01]

    def ownership_concentration(self):
        for company, owners in group_pairs_by_side(self._stakes, 1).items():
            distributions = [*owners.values()], [0.0, *self._traced[company].values()]
            max_direct, max_traced = map(max, distributions)
            hhi_values = (math.sumprod(shares, shares) for shares in distributions)
            yield company, max_direct, max_traced, *hhi_values, round_share(
                max_direct
            ) <= 0.5 < round_share(max_traced)

    def market_common_ownership(self):
        markets = defaultdict(dict)
        for party in self._accounts:
            market = (
                self._party("jurisdiction_code")[party],
                self._party("sector")[party],
            )
            if None not in market and self._figure(party, "revenue") > 0:
                markets[market][party] = self._figure(party, "revenue")
        for market, revenues in markets.items():
            cross_terms = 0.0
            total_squared = sum(revenues.values()) ** 2
            for j, k in permutations(revenues, 2):
                owners, rival_owners = self._traced[j], self._traced[k]
                if overlap := sum(
                    share * rival_owners.get(owner, 0)
                    for owner, share in owners.items()
                ):
                    cross_terms += (
                        revenues[j]
                        * revenues[k]
                        * overlap
                        / sum(s * s for s in owners.values())
                    )
            sum_of_squares = sum(revenue**2 for revenue in revenues.values())
            yield *market, len(
                revenues
            ), sum_of_squares / total_squared, cross_terms / total_squared

    def ultimate_investor_flows(self):
        flows = defaultdict(list)
        for *ids, hops, share in self.ultimate_parents():
            codes = tuple(self._party("jurisdiction_code")[party] for party in ids)
            if hops and len(set(codes)) > 1:
                flows[codes].append(share * self._figure(ids[0], "equity"))
        return {codes: (len(amounts), sum(amounts)) for codes, amounts in flows.items()}

    def holding_history(self):
        histories = defaultdict(dict)
        for c in self._changes:
            share = finite(c.relations_value) if c.change_kind == "set" else None
            histories[c.party_id, c.child_id][c.effective_at] = share
        for pair, history in histories.items():
            change_times = [next(run) for _, run in groupby(history, history.get)]
            intervals = zip(change_times, [*change_times[1:], None])
            yield from (
                (*pair, start, end, history[start])
                for start, end in intervals
                if history[start] is not None
            )

    def ownership_periods(self):
        def get_reachable_pairs(holder: int, reports: list[tuple]) -> set[tuple]:
            reachable = brute.shortest_distances(
                brute.build_adjacency(report[:2] for report in reports), [holder]
            )
            return {(holder, company) for company in reachable if company != holder}

        return compute_periods(self._reports, self._changes, get_reachable_pairs)

    def stream_current_holdings(self):
        for pair, c in {(c.party_id, c.child_id): c for c in self._changes}.items():
            if c.change_kind == "set":
                yield *pair, c.relations_value, c.change_id, c.effective_at

    def stream_beneficial_owner_changes(self):
        old = self._totals
        new = self.closure_incremental_refresh()
        for a, b in old.keys() | new.keys():
            old_share = old.get((a, b), 0.0)
            new_share = new.get((a, b), 0.0)
            if a in self._persons and (round_share(old_share) > 0.25) != (
                round_share(new_share) > 0.25
            ):
                yield b, a, (
                    "gained" if new_share > old_share else "lost"
                ), old_share, new_share

    def stream_threshold_alerts(self):
        shares = dict(self._direct)
        for c in self._changes:
            pair = c.party_id, c.child_id
            old_share = shares.get(pair, 0.0)
            new_share = shares[pair] = (
                finite(c.relations_value) if c.change_kind == "set" else 0.0
            )
            crosses_threshold = any(
                (round_share(old_share) > t) != (round_share(new_share) > t)
                for t in (0.25, 0.5, 0.75)
            )
            if crosses_threshold and c.party_id != c.child_id:
                yield c.change_id, *pair, old_share, new_share

    def stream_filing_windows(self):
        windows = defaultdict(list)
        jurisdiction = self._party("jurisdiction_code")
        for c in self._changes:
            day = datetime.combine(c.effective_at.date(), time(), UTC)
            flags = (
                1,
                c.change_kind == "end",
                c.filed_at - c.effective_at > timedelta(hours=720),
            )
            for offset in range(7):
                windows[day - timedelta(offset), jurisdiction[c.child_id]].append(flags)
        return {key: tuple(map(sum, zip(*rows))) for key, rows in windows.items()}

    def stream_restructuring_sessions(self):
        sessions_by_company = defaultdict(list)
        for c in self._changes:
            sessions = sessions_by_company[c.child_id]
            if (
                not sessions
                or c.effective_at - sessions[-1][-1].effective_at > THREE_DAYS
            ):
                sessions.append([])
            sessions[-1].append(c)
        for session in (
            session for sessions in sessions_by_company.values() for session in sessions
        ):
            if (holder_count := len({c.party_id for c in session})) >= 3:
                first, last = session[0], session[-1]
                yield first.child_id, first.effective_at, last.effective_at, len(
                    session
                ), holder_count

    def stream_stake_transfers(self):
        for changes in group_pairs_by_side(
            {(c.change_id, c.child_id): c for c in self._changes}, 1
        ).values():
            for sale, purchase in permutations(changes.values(), 2):
                if (
                    (sale.change_kind, purchase.change_kind) == ("end", "set")
                    and sale.party_id != purchase.party_id
                    and 0.05 <= (share := finite(purchase.relations_value)) <= 1
                    and sale.effective_at
                    <= purchase.effective_at
                    <= sale.effective_at + THREE_DAYS
                ):
                    yield sale.change_id, purchase.change_id, sale.child_id, sale.party_id, purchase.party_id, share

    def stream_watchlist_hits(self):
        for c in self._changes:
            for entry in (
                self._listed(c.effective_at.date()) if c.change_kind == "set" else ()
            ):
                is_direct = entry.party_id == c.party_id
                if (
                    is_direct
                    or round_share(self._totals.get((entry.party_id, c.party_id), 0))
                    > 0.5
                ):
                    yield c.change_id, entry.entry_id, c.party_id, c.child_id, is_direct


MODELLED_QUERIES = [name for name in vars(RegisterModel) if not name.startswith("_")]
