"""Contact jobs without contacts, and with married ones only."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import contacts

ONE_PER_CONTACT = ["nearest_centre", "contact_kmeans", "coreset_kmeans"]
BY_COLOUR = ["fair_kmeans_contacts", "fair_coreset_kmeans", "fairlet_kmeans", "fair_assignment", "red_blue_matching",
             "fairlet_decomposition"]


@pytest.fixture(scope="module", params=["false", "marital = 'married' and age is not null"])
def folder(request, spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("contacts"))
    rows = spark.read.parquet(f"{sf001}/bank_contacts.parquet").where(request.param).limit(60)
    rows.write.parquet(f"{path}/bank_contacts.parquet")
    return path


@pytest.mark.parametrize("job", ONE_PER_CONTACT)
def test_one_row_per_contact(spark, folder, job):
    assert getattr(contacts, job)(spark, folder).count() == spark.read.parquet(f"{folder}/bank_contacts.parquet").count()


@pytest.mark.parametrize("job", BY_COLOUR)
def test_one_colour_has_no_fair_clusters(spark, folder, job):
    assert getattr(contacts, job)(spark, folder).collect() == []


def test_summaries_weigh_as_much_as_the_contacts(spark, folder):
    weight = contacts.contact_coreset(spark, folder).agg(F.sum("weight")).first()[0] or 0
    assert weight == contacts.coreset_membership(spark, folder).count() == contacts.coreset_expansion(spark, folder).count()
    assert weight == spark.read.parquet(f"{folder}/bank_contacts.parquet").count()
