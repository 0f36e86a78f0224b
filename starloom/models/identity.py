"""Identity resolution: group client accounts that belong to the same person."""

from pyspark.sql import DataFrame

from starloom.functions.people import is_well_formed_email, extract_phone_digits
from starloom.functions.text import fold
from starloom.operators.components import connected_components, link_by_shared_value
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.joins import distinct_keys, skew_aware_join
from starloom.plans.ventes.cleaning import normalize_nulls
from starloom.sources.scratch import stage


def build_identity_groups(raw_clients: DataFrame) -> DataFrame:
    """Link client ids transitively by shared email or phone, and return each with its group's minimum id and size."""
    clients = with_columns(
        normalize_nulls(raw_clients, ["id_client", "email", "telephone"]),
        email=fold("email"),
    )
    # Emails contain '@' and phones contain only digits, so they can share a column without colliding.
    contact_expr = f"explode(array(IF({is_well_formed_email('email')}, email, NULL), {extract_phone_digits('telephone')}))"
    contacts = stage(project(clients, "id_client", contact=contact_expr), "contacts")
    links = connected_components(link_by_shared_value(contacts, "id_client", "contact"))
    links = project(links, id_client="child", master_id="parent")
    members = distinct_keys(contacts, "id_client").join(links, "id_client", "left")
    members = with_columns(members, master_id="coalesce(master_id, id_client)")
    link_counts = aggregate(links, ["master_id"], others="count(*)")
    return project(
        skew_aware_join(members, link_counts, "master_id"),
        "id_client",
        "master_id",
        group_size="1 + coalesce(others, 0)",
    )
