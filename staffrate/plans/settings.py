"""Run parameters of the staffing-ratio analysis."""

from __future__ import annotations

from dataclasses import dataclass

from ..operators.rollup import Rule

# Merged groups: early-grade teachers and school-health staff are reported
# together, with the fixed code lists shown on the dashboard.
MERGE_RULES = (
    Rule("cluster_group", ("K-5", "Early Inter"), "cluster_group", "Grade K-5 or Early Intervention Teacher"),
    Rule("cluster_group", ("K-5 or Early",), "cluster_codes", "085, 100-105, 131-133"),
    Rule(
        "cluster_group",
        ("Social", "Psych", "Nurse"),
        "cluster_group",
        "School Health (Nurse, Psychologist, Social Worker)",
    ),
    Rule("cluster_group", ("Social", "Psych", "Nurse"), "cluster_codes", "404, 405, 407, 409"),
)

# Prefixes removed from reported unit names to give a short display name.
NAME_PREFIXES = ("State Charter Schools- ", "State Charter Schools II- ", "State Schools- ")

# Title I status classes, tested in this order (case-sensitive substrings).
TITLE_ONE_CLASSES = (("Not a", "not_t1"), ("schoolwide", "t1_schoolwide"), ("targeted", "t1_tgt_assist"))


@dataclass(frozen=True)
class Settings:
    state_code: str = "NX"
    state_row_id: str = "999"
    extra_unit: str = "NX-1999999"
    first_export: str = "staff_export_fy2017_fy2021.xlsx"
    second_export: str = "staff_export_fy2022.xlsx"
    header_row: int = 3
    latest_year: str = "2022"
    change_years: tuple[str, ...] = ("2017", "2021", "2022")
    template_unit: str = "NX-601"
    template_year: str = "2022"
    overall_unit: str = "NX-00"
    overall_region_name: str = "All State RESAs"
    overall_geoid: int = 1300000
    region_geoid_shift: int = 13
    regular_marker: str = "Regular"
    percentile_population: str = "regular"  # or "all"
    zero_staff_first_percentile: bool = True

    @property
    def unit_prefix(self) -> str:
        return f"{self.state_code}-"

    @property
    def state_unit(self) -> str:
        return self.unit_prefix + self.state_row_id
