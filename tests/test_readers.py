"""Tests that warehouse exports and databases are read into a common schema. All test data is synthetic."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tendertrace.plans.loading import load_graph_registry, load_mapped_source
from tendertrace.plans.preparation import read_warehouse
from tendertrace.sources.inputs import Inputs
from tendertrace.sources.readers import CsvExport, Database
from tendertrace.sources.schemas import (
    FACTS,
    LAYOUTS,
    REGISTRY,
    SUPPLIERS,
    WAREHOUSE,
    Layout,
    MissingColumnsError,
)
from tests import seed
from tests.building import write_tables
from tests.comparing import rows

REGISTRY_EXPORT = {
    "fato_contratos": (
        "id_contrato,objeto_contrato,orgao_entidade_id,cnpj_contratada,id_modalidade,valor_global,data_assinatura,"
        "numero_contrato,processo,valor_inicial,valor_parcelas,data_vigencia_inicio,data_vigencia_fim,data_publicacao\n"
        '01," açaí, ""fresh""\r\n\\N ",007, 08,1,12.50,2026-01-31,,,,,,,\n'
        '02,"",007, 08,1,,,,,,,,,\n'
        "#3,,007, 08,1,-1,,,,,,,,\n"
    ),
    "dim_orgaos": "ORGAO_ENTIDADE_NOME,orgao_entidade_id,codigo_unidade,nome_unidade,extra\nCâmara,007,,,x\n",
    "dim_fornecedores": "cnpj_contratada,nome_contratada\n 08,null\n08,Other\n",
    "dim_modalidades": "id_modalidade,modalidade_nome\n1,Pregão\n",
}


@pytest.fixture
def export(tmp_path) -> CsvExport:
    for table, text in REGISTRY_EXPORT.items():
        (tmp_path / f"{table}.csv").write_bytes(text.encode())
    return CsvExport(str(tmp_path))


def test_csv_reader_preserves_values(spark, export):
    inputs = Inputs(spark, export.folder, export, LAYOUTS["registry"])
    assert rows(read_warehouse(spark, inputs)) == [
        ("#3", None, None, "Câmara", "null", "Pregão", -1, None),
        (
            "01",
            None,
            ' açaí, "fresh"\r\n\\N ',
            "Câmara",
            "null",
            "Pregão",
            12.5,
            date(2026, 1, 31),
        ),
        ("02", None, "", "Câmara", "null", "Pregão", None, None),
    ]


def test_rejects_export_with_mismatched_layout(spark, export):
    with pytest.raises(
        MissingColumnsError,
        match="fato_contratos lacks required columns: categoria_processo",
    ):
        read_warehouse(spark, Inputs(spark, export.folder, export, LAYOUTS["lookup"]))


def test_load_rejects_parquet_missing_required_column(spark, tmp_path):
    registry_path = write_tables(tmp_path, **seed.TABLES) / "estabelecimento.parquet"
    pq.write_table(pq.read_table(registry_path).drop_columns("numero"), registry_path)
    with pytest.raises(
        MissingColumnsError, match="estabelecimento lacks required columns: numero"
    ):
        load_graph_registry(spark, tmp_path)


def test_partitioned_jdbc_read_returns_all_rows(spark, awkward_tables):
    # Spark bundles Derby, which runs in-process and does not open a port.
    url = "jdbc:derby:memory:warehouse;create=true"
    file_inputs = Inputs(spark, str(awkward_tables))
    file_inputs.untranslated(FACTS).write.jdbc(url, FACTS.name)

    database = Database(
        url, signed_between=(date(2024, 12, 1), date(2025, 3, 1)), connections=3
    )
    facts = Inputs(spark, str(awkward_tables), database).facts
    assert facts.select(F.spark_partition_id()).distinct().count() == 3
    assert rows(facts) == rows(file_inputs.facts)


@pytest.mark.parametrize(("connections", "sizes"), [(1, [108]), (4, [28, 28, 25, 27])])
def test_jdbc_read_is_partitioned_by_key_range(spark, connections, sizes):
    url = f"jdbc:derby:memory:ranges{connections};create=true"
    ids = [f"{n:02}345678000100" for n in range(100)] + [
        None,
        "",
        " 99",
        "25",
        "25.000",
        "25.000",
        "EX-1234567",
        "é",
    ]
    suppliers = spark.createDataFrame(
        [(tax_id, "a", "b") for tax_id in ids], SUPPLIERS.source_schema
    )
    suppliers.dropna().write.option(
        "createTableColumnTypes", "cnpj_contratada VARCHAR(20)"
    ).jdbc(url, SUPPLIERS.name)
    # Derby accepts a null in this VARCHAR column only if the column is omitted from the write.
    suppliers.filter("cnpj_contratada IS NULL").drop("cnpj_contratada").write.jdbc(
        url, SUPPLIERS.name, "append"
    )

    result = Database(url, connections=connections).read(spark, SUPPLIERS)
    assert rows(result) == rows(suppliers)
    assert rows(result.groupBy(F.spark_partition_id()).count()) == list(
        enumerate(sizes)
    )


def test_loads_warehouse_and_registry_from_one_database_with_name_mapping(
    spark, seed_tables, tmp_path
):
    url = "jdbc:derby:memory:own;create=true"
    file_inputs = Inputs(spark, str(seed_tables))
    mapping = {
        table.name: {
            "table": f"own_{i}",
            "columns": {field.source: f"My {field.name}" for field in table.fields},
        }
        for i, table in enumerate((*WAREHOUSE, REGISTRY))
    }
    (tmp_path / "names.json").write_text(json.dumps(mapping))
    database_inputs = Inputs(spark, str(tmp_path / "no files"), Database(url))
    with pytest.raises(MissingColumnsError, match="own_0 is missing; own_1 is missing"):
        load_mapped_source(spark, database_inputs, mapping=tmp_path / "names.json")

    for table in (*WAREHOUSE, REGISTRY):
        table_mapping = mapping[table.name]
        file_inputs.untranslated(table).withColumnsRenamed(
            table_mapping["columns"]
        ).write.jdbc(url, table_mapping["table"])
    loaded = load_mapped_source(spark, database_inputs, mapping=tmp_path / "names.json")
    assert rows(loaded.filter("n_links > 0"), "supplier", "address") == [
        (name, seed.SHARED_ADDRESS) for name in ("Alfa", "Beta")
    ]


def test_mapped_source_reports_all_schema_errors_before_writing(spark, tmp_path):
    source = write_tables(tmp_path / "in", **seed.TABLES)
    registry = pq.read_table(source / "estabelecimento.parquet")
    pq.write_table(
        registry.set_column(0, "cnpj_basico", registry[0].cast(pa.int64())),
        source / "estabelecimento.parquet",
    )
    layout = Layout.from_mapping(
        {
            "dim_orgaos": {"table": "buyers"},
            "fato_contratos": {"columns": {"processo": "file"}},
        }
    )
    with pytest.raises(
        MissingColumnsError,
        match="columns: file; buyers is missing; .* not text: cnpj_basico",
    ):
        load_mapped_source(
            spark, Inputs(spark, str(source), layout=layout), target=tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="unknown tables or columns: dim_orgaos.nome"):
        Layout.from_mapping({"dim_orgaos": {"columns": {"nome": "name"}}})
