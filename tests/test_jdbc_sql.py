from thermalake.operators.jdbc import create_table_sql, delete_since_sql


def test_statements():
    assert create_table_sql("iot_temp_clean") == (
        "CREATE TABLE IF NOT EXISTS iot_temp_clean (id TEXT, room_id TEXT, noted_date DATE, temp NUMERIC, out_in TEXT)"
    )
    assert delete_since_sql("iot_temp_clean") == "DELETE FROM iot_temp_clean WHERE noted_date >= ?"
