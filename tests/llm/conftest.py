import pytest


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    """Use fewer shuffle partitions, since tiny tables do not benefit from more Python workers."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("set_conf")({"spark.sql.shuffle.partitions": "3"})
