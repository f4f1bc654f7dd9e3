from stagehand.plans.registry_reports import linked
from stagehand.schemas import CURATED_COLUMNS, CURATED_DDL, KEY


def test_groups_join_through_mail_and_phone(spark):
    # Made-up contacts: key, e-mail address, phone number.
    contacts = [
        ("c", " Shared@x.test ", None), ("b", "shared@x.test", "+1 (23)"), ("é", None, "123"), ("c", None, None),
        ("d", "own@x.test", "--"), ("e", "", "n/a"), ("f", None, "999"), ("f", None, "999"), ("g", "123", None), (None, "own@x.test", None),
    ]
    rows = [dict.fromkeys(CURATED_COLUMNS) | {KEY: k, "email": e, "phone_number": p} for k, e, p in contacts]
    got = sorted(map(tuple, linked(spark.createDataFrame(rows, CURATED_DDL)).collect()))
    assert got == [("b", "b", 3), ("c", "b", 3), ("é", "b", 3)]


def test_no_contacts_give_no_groups(spark):
    assert linked(spark.createDataFrame([], CURATED_DDL)).count() == 0
