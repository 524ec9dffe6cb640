"""Transform raw aid reports into classified bilateral flows and aggregate them by recipient state and year."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidloom.functions.aggregates import only_value, sum_known
from aidloom.functions.categories import bucketize, first_match, is_in
from aidloom.functions.numeric import MILLION, share
from aidloom.functions.text import contains_any, starts_with_any
from aidloom.operators.checks import require_count
from aidloom.operators.dictionary import Dictionary
from aidloom.operators.grouping import count_by, summarize
from aidloom.operators.joins import join_lookup
from aidloom.operators.reshape import category_totals
from aidloom.plans.spine import STATE_YEAR_KEY
from aidloom.storage.results import Result
from aidloom.storage.scratch import materialize

# Codes defined by the reporting standard.
DEVELOPMENT_ASSISTANCE = 10
BILATERAL = 1
REVISION, PROVISIONAL, NET_FIGURE = 2, 5, 9
CORE_SUPPORT = "B01"
# Aid types and purposes for in-donor spending: scholarships, administration, refugees.
IN_DONOR_AID_TYPES = ("E", "G", "H")
IN_DONOR_PURPOSES = (91010, *range(93010, 93019), 99820)
# Sectors that recipient governments may see as a threat: government and civil society; peace and security.
CONTENTIOUS_SECTORS = (151, 152)
# Sector bands, keyed by their lowest sector code.
SECTOR_BANDS = {
    100: "social",
    200: "economic",
    300: "production",
    400: "multisector",
    500: "commodity",
    600: "debt",
    700: "humanitarian",
    910: "administrative",
    930: "refugees",
    998: "unspecified",
}
# Channel code ranges for civil society organisations (CSOs), overall and by where they are based.
CSO_CODES = (20000, 29999)
CSO_CHANNELS = {
    "cso_unspecified": (20000, 20000),
    "cso_international": (21000, 21999),
    "cso_donor": (22000, 22999),
    "cso_developing": (23000, 23999),
}

FLOW_COLUMNS = (
    "year",
    "donor_iso3",
    "donor_name",
    "recipient_iso3",
    "recipient_gwcode",
    "recipient_name",
    "commitment",
    "contentious",
    "sector_grouping",
    "sector_code",
    "cso_flow",
    "cso_channels",
    "channel_code",
    "aid_t",
)
CONTENTIOUS_TOTALS = {level: f"oda_contentious_{level}" for level in ("high", "low")}
CHANNEL_TOTALS = {channel: f"oda_{channel}" for channel in CSO_CHANNELS}
TOTALS = (
    "total_oda",
    *CONTENTIOUS_TOTALS.values(),
    "oda_cso_total",
    *CHANNEL_TOTALS.values(),
)

_RECIPIENT_COLUMNS = ("de_recipientcode", "recipient_name")
_CSO_TOTALS = {True: "oda_through_csos", False: "oda_outside_csos"}
_METRIC_COLUMNS = (
    "n_rows",
    "total_oda",
    *CONTENTIOUS_TOTALS.values(),
    *_CSO_TOTALS.values(),
    *CHANNEL_TOTALS.values(),
)


def is_bilateral_aid() -> Column:
    """Return whether the report is bilateral development assistance."""
    return (F.col("category") == DEVELOPMENT_ASSISTANCE) & (
        F.col("bi_multi") == BILATERAL
    )


def has_group_code() -> Column:
    """Return whether the recipient code refers to a group of countries."""
    return F.col("de_recipientcode").endswith("_X")


def has_group_name() -> Column:
    """Return whether the recipient name refers to a group of countries."""
    return contains_any("recipient_name", "unspecified", "regional")


def is_settled() -> Column:
    """Return whether the report is neither provisional nor a net figure. A null report type counts as settled."""
    return ~is_in("initial_report", (PROVISIONAL, NET_FIGURE))


def is_spent_in_donor_country() -> Column:
    """Return whether the aid type or purpose code indicates in-donor spending."""
    is_in_donor_type = F.col("aid_t").isNotNull() & starts_with_any(
        "aid_t", *IN_DONOR_AID_TYPES
    )
    return is_in_donor_type | is_in("purpose_code", IN_DONOR_PURPOSES)


def flow_rules() -> dict[str, Column]:
    """Return the predicates a report must satisfy to count as a flow, keyed by rejection reason."""
    return {
        "not_bilateral_aid": is_bilateral_aid(),
        "not_settled": is_settled(),
        "spent_in_donor_country": ~is_spent_in_donor_country(),
        "no_single_recipient": ~has_group_code() & ~has_group_name(),
    }


def counts_as_flow() -> Column:
    """Return the study's filter predicate: settled bilateral aid that reaches a single known country."""
    return reduce(operator.and_, flow_rules().values())


def commitment() -> Column:
    """Convert the committed amount from millions of dollars to dollars."""
    return F.col("usd_commitment_defl") * MILLION


def classify_reports(reports: DataFrame) -> DataFrame:
    """Add the dollar amount and classification columns to a batch or streaming DataFrame of raw reports."""
    channel = F.col("channel_code")
    is_core_support = F.col("aid_t") == CORE_SUPPORT
    channel_cases = [
        (channel.between(*code_range), name)
        for name, code_range in CSO_CHANNELS.items()
    ]
    return reports.withColumns(
        {
            "donor_iso3": F.col("de_donorcode"),
            "recipient_iso3": F.col("de_recipientcode"),
            "commitment": commitment(),
            "contentious": F.when(
                is_in("sector_code", CONTENTIOUS_SECTORS), "high"
            ).otherwise("low"),
            "sector_grouping": bucketize("sector_code", SECTOR_BANDS),
            "cso_flow": F.coalesce(
                is_core_support | channel.between(*CSO_CODES), F.lit(False)
            ),
            "cso_channels": first_match(
                [(is_core_support, "cso_unspecified"), *channel_cases]
            ),
        }
    )


def flows(reports: DataFrame) -> DataFrame:
    """Filter reports to those that count as flows and classify them. State keys are joined later."""
    return classify_reports(reports.filter(counts_as_flow()))


def recipient_states(flows: DataFrame, states: DataFrame, places: Dictionary) -> Result:
    """Map each recipient code to a state using all its name variants, or to null if they conflict.

    Names that the dictionary cannot resolve fall back to an exact match on microstate names.
    """
    mapping = materialize(
        _map_codes_to_states(count_by(flows, *_RECIPIENT_COLUMNS), states, places)
    )
    return Result(mapping, {"conflicting_codes": mapping.filter(F.col("n_states") > 1)})


def flows_tidy(flows: DataFrame, recipients: DataFrame) -> Result:
    """Build the fact table by joining each flow to the state for its recipient code."""
    state_lookup = recipients.select(
        "de_recipientcode", F.col("gwcode").alias("recipient_gwcode")
    )
    rows = join_lookup(
        flows, state_lookup, ["de_recipientcode"], key_counts=recipients
    ).select(*FLOW_COLUMNS)

    def check_row_count(stored: Result) -> None:
        expected_count = recipients.agg(F.sum("n_rows")).first()[0] or 0
        require_count(
            stored.rows.count(), expected_count, "aid flows with their states"
        )

    return Result(rows, check=check_row_count, partition_by="year")


def flow_digest(
    flows: DataFrame,
    states: DataFrame,
    places: Dictionary,
    by: Sequence[str] = (),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Aggregate counts and totals by recipient code, name, year and ``by``, and add the code's ``gwcode``.

    The reports, by far the largest source, are scanned once and never joined: both the state mapping and the
    totals are derived from this aggregate. Pass a previous digest as ``earlier`` to update it incrementally
    without rescanning its flows.
    """
    group_keys = (*_RECIPIENT_COLUMNS, "year", *by)
    totals = flows.groupBy(*group_keys).agg(*_metric_aggregates())
    if earlier is not None:
        totals = summarize(
            totals.unionByName(earlier.drop("gwcode")),
            group_keys,
            _METRIC_COLUMNS,
            F.sum,
        )
    digest = materialize(totals)
    recipients = _map_codes_to_states(
        summarize(digest, _RECIPIENT_COLUMNS, ["n_rows"], F.sum), states, places
    )
    return join_lookup(
        digest, recipients.select("de_recipientcode", "gwcode"), ["de_recipientcode"]
    )


def totals_of_digest(
    digest: DataFrame, cso_total_counts_cso_flows: bool = False
) -> DataFrame:
    """Roll up the digest to eight totals and six shares per recipient state and year.

    In the published study, ``oda_cso_total`` and therefore ``prop_cso`` cover the aid that does *not* go
    through CSOs. The default matches this for reproducibility; set ``cso_total_counts_cso_flows`` to sum
    the aid that does go through CSOs instead.
    """
    renamed = digest.withColumnRenamed(
        _CSO_TOTALS[cso_total_counts_cso_flows], "oda_cso_total"
    )
    keyed = renamed.dropna(subset=list(STATE_YEAR_KEY))
    return _with_shares(summarize(keyed, STATE_YEAR_KEY, TOTALS, F.sum))


def aid_totals(
    tidy_flows: DataFrame, cso_total_counts_cso_flows: bool = False
) -> DataFrame:
    """Compute ``totals_of_digest`` from the fact table or any subset of its rows."""
    digest = tidy_flows.groupBy(F.col("recipient_gwcode").alias("gwcode"), "year").agg(
        *_metric_aggregates()
    )
    return totals_of_digest(digest, cso_total_counts_cso_flows)


def _map_codes_to_states(
    name_counts: DataFrame, states: DataFrame, places: Dictionary
) -> DataFrame:
    name_matches = places.resolve_names(
        name_counts, "recipient_name", {"gwn": "from_dictionary"}
    )
    microstates = (
        states.filter("microstate")
        .groupBy("country_name")
        .agg(only_value("gwcode").alias("micro"))
    )
    resolved = join_lookup(
        name_matches, microstates, {"recipient_name": "country_name"}
    )
    candidates = resolved.groupBy(
        "de_recipientcode", F.coalesce("from_dictionary", "micro").alias("state")
    ).agg(F.count("*").alias("n_names"), F.sum("n_rows").alias("n_rows"))
    return candidates.groupBy("de_recipientcode").agg(
        only_value("state").alias("gwcode"),
        F.sum("n_names").alias("n_names"),
        F.count("state").alias("n_states"),
        F.sum("n_rows").alias("n_rows"),
    )


def _metric_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        sum_known("commitment").alias("total_oda"),
        *category_totals("commitment", "contentious", CONTENTIOUS_TOTALS),
        *category_totals("commitment", "cso_flow", _CSO_TOTALS),
        *category_totals("commitment", "cso_channels", CHANNEL_TOTALS),
    ]


def _with_shares(totals: DataFrame) -> DataFrame:
    numerators = {
        "prop_contentious": F.col("oda_contentious_high"),
        "prop_noncontentious": F.col("oda_contentious_low"),
        "prop_cso": F.col("oda_cso_total"),
        "prop_cso_int": F.col("oda_cso_international"),
        # "Domestic" is from the donor's perspective: NGOs based in the donor country.
        "prop_cso_dom": F.col("oda_cso_donor"),
        "prop_cso_foreign": F.col("oda_cso_international") + F.col("oda_cso_donor"),
    }
    return totals.withColumns(
        {name: share(numerator, "total_oda") for name, numerator in numerators.items()}
    )
