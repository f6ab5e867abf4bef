"""Policy values of the reliability workload, gathered in one frozen object.

Every threshold, window, vocabulary and mapping the operators use lives here, so a
different network needs only a different ``Policy``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Time zone of the timetable's wall clock.
    time_zone: str = "America/New_York"

    # Arrival delays beyond this many seconds either way are feed mismatches, dropped.
    max_plausible_delay_sec: int = 3600

    # A route whose trips must carry a branch; rows of it without one are dropped.
    branched_route: str = "Red"

    # Subway routes covered by the alert archive scan.
    alert_routes: tuple[str, ...] = (
        "Red", "Orange", "Blue", "Green-B", "Green-C", "Green-D", "Green-E", "Mattapan",
    )
    # First wall-clock start an alert may have to be kept.
    alert_start_from: str = "2023-01-01 00:00:00"

    # Reported line -> route whose alerts apply to it (branches share the trunk's).
    alert_route_for_line: tuple[tuple[str, str], ...] = (("Red-A", "Red"), ("Red-B", "Red"))

    # Alert eligibility: effects that never set a status, minimum length, narrow scope.
    excluded_effects: tuple[str, ...] = ("ACCESSIBILITY_ISSUE", "ADDITIONAL_SERVICE")
    min_alert_hours: int = 12
    min_stops_affected: int = 3
    # Facility notices: a header matching the first pattern, with no match of the
    # second within its first ``line_mention_chars`` characters, is not a service alert.
    facility_pattern: str = "parking|garage"
    line_name_pattern: str = "Orange Line|Red Line|Blue Line|Green Line|Mattapan"
    line_mention_chars: int = 50

    # Winning order of alert effects on a day, most service-affecting first.
    effect_precedence: tuple[str, ...] = (
        "NO_SERVICE",
        "REDUCED_SERVICE",
        "SIGNIFICANT_DELAYS",
        "MODIFIED_SERVICE",
        "DETOUR",
        "STOP_MOVED",
        "OTHER_EFFECT",
        "UNKNOWN_EFFECT",
    )
    # Effects under which trains run another pattern than published, so delays are noise.
    masking_effects: tuple[str, ...] = (
        "NO_SERVICE", "REDUCED_SERVICE", "MODIFIED_SERVICE", "DETOUR", "UNKNOWN_EFFECT",
    )

    # Windows, in days back from the latest delay date (as_of).
    overview_window_days: int = 30      # service_date >= as_of - 30 (31 dates)
    duration_sample_days: int = 30      # as_of - 29 .. as_of (30 dates)
    detail_window_days: int = 365       # service_date >= as_of - 365 (366 dates)
    availability_window_days: int = 365  # date > as_of - 365 (365 dates)

    # Display thresholds (seconds of delay; percent available).
    delay_good_max_sec: float = 60.0
    delay_warn_max_sec: float = 240.0
    availability_good_min: float = 50.0
    availability_warn_min: float = 20.0
    # A trend smaller than this many seconds either way is flat (0.1 minute).
    flat_trend_sec: float = 6.0
    min_trend_points: int = 4

    # Chart bounds: quantiles, padding share, padding when flat, minimum values.
    bounds_low_q: float = 0.02
    bounds_high_q: float = 0.98
    bounds_pad_share: float = 0.12
    bounds_flat_pad: float = 60.0
    bounds_min_values: int = 5

    # Status digest: date range, shown runs per route, reason characters.
    digest_from: str = "2023-07-01"
    digest_to: str = "2024-06-30"
    digest_max_ranges: int = 15
    digest_reason_chars: int = 90

    # Worst days per line.
    worst_days_k: int = 5

    # Relative rank error allowed to the approximate percentile jobs.
    approx_rank_error: float = 0.01

    # Display names of lines (line id, label).
    line_labels: tuple[tuple[str, str], ...] = (
        ("Red-A", "Red Line (Ashmont)"),
        ("Red-B", "Red Line (Braintree)"),
        ("Orange", "Orange Line"),
        ("Blue", "Blue Line"),
        ("Green-B", "Green Line B"),
        ("Green-C", "Green Line C"),
        ("Green-D", "Green Line D"),
        ("Green-E", "Green Line E"),
        ("Mattapan", "Mattapan Trolley"),
    )
    # Terminus each direction of a line runs toward (line, direction_id, destination).
    direction_destinations: tuple[tuple[str, bool, str], ...] = (
        ("Blue", False, "Bowdoin"), ("Blue", True, "Wonderland"),
        ("Green-B", False, "Boston College"), ("Green-B", True, "Government Center"),
        ("Green-C", False, "Cleveland Circle"), ("Green-C", True, "Government Center"),
        ("Green-D", False, "Riverside"), ("Green-D", True, "Union Square"),
        ("Green-E", False, "Heath Street"), ("Green-E", True, "Medford/Tufts"),
        ("Mattapan", False, "Mattapan"), ("Mattapan", True, "Ashmont"),
        ("Orange", False, "Forest Hills"), ("Orange", True, "Oak Grove"),
        ("Red-A", False, "Ashmont"), ("Red-A", True, "Alewife"),
        ("Red-B", False, "Braintree"), ("Red-B", True, "Alewife"),
    )
    # Display label and explanation of alert effects (effect, label, description). Effects that
    # name no category are shown as they are.
    effect_labels: tuple[tuple[str, str, str], ...] = (
        ("NO_SERVICE", "No service", "The alert suspends trains between some or all stations."),
        ("REDUCED_SERVICE", "Reduced service", "Riders get fewer trains than the timetable promises."),
        ("SIGNIFICANT_DELAYS", "Significant delays", "Trains run, but riders are told to expect long waits."),
        ("MODIFIED_SERVICE", "Modified service", "Trains follow another pattern than the timetable's."),
        ("DETOUR", "Detour", "Riders are sent around a closed section, often by bus."),
        ("STOP_MOVED", "Stop moved", "Boarding happens at a different spot for now."),
        ("ADDITIONAL_SERVICE", "Additional service", "More trains run than planned, for instance for an event."),
        ("ACCESSIBILITY_ISSUE", "Accessibility issue", "Lifts, escalators or ramps are out of use; trains are unaffected."),
    )

    def alert_route_map(self) -> dict[str, str]:
        return dict(self.alert_route_for_line)


DEFAULT_POLICY = Policy()
