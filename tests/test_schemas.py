"""Output columns and types of the warehouse queries, and plan shape."""

from __future__ import annotations

import pytest

from table_checks import data_root
from starmart.plans import estimates, feed, quality, warehouse

SCHEMAS = {
    (warehouse, "transaction_ids"): "tid:bigint,pid:int,pname:string,age:int,gender:string,cardno:string,"
    "card_brand:string,card_type:string,tdate:timestamp_ntz,amount:double,ttc:int,trans_type:string,mcc:int,"
    "merchant_city:string",
    (warehouse, "fact"): "tid:bigint,pid:int,cid:bigint,ttc:int,mcc:int,date_key:int,tdate:timestamp_ntz,amount:double",
    (warehouse, "dim_cards"): "cid:bigint,cardno:string,card_brand:string,card_type:string",
    (warehouse, "dim_date"): "date_key:int,date:date,year:int,quarter:int,month:int,month_name:string,day:int",
    (warehouse, "dim_customers"): "pid:int,pname:string,age:int,gender:string",
    (warehouse, "dimension_counts"): "table_name:string,row_count:bigint",
    (warehouse, "total_by_city"): "merchant_city:string,TotalTransactionValue:double",
    (warehouse, "total_by_year_gender"): "year:int,gender:string,TotalTransactionValue:double",
    (warehouse, "total_by_card_brand_type"): "card_brand:string,card_type:string,NumTransactions:bigint,"
    "TotalTransactionValue:double",
    (warehouse, "quarterly_by_trans_type"): "quarter:int,trans_type:string,TotalTransactionValue:double",
    (warehouse, "transaction_cube"): "year:int,card_brand:string,gender:string,NumTransactions:bigint",
    (warehouse, "transaction_cube_grouping_id"): "year:int,card_brand:string,gender:string,grouping_id:int,"
    "NumTransactions:bigint",
    (warehouse, "monthly_trends"): "year:int,month:int,month_name:string,NumTransactions:bigint,"
    "TotalTransactionValue:double,AvgTransactionValue:double",
    (warehouse, "customer_totals"): "pid:int,NumTransactions:bigint,TotalTransactionValue:double",
    (warehouse, "customer_value_deciles"): "Decile:int,NumCustomers:bigint,TotalTransactions:bigint,"
    "TotalTransactionValue:double",
    (warehouse, "customer_value_share"): "Decile:int,NumCustomers:bigint,TotalTransactions:bigint,"
    "TotalTransactionValue:double,ShareOfTotalValue:double",
    (warehouse, "rollup_year_quarter_month"): "level:int,year:int,quarter:int,month:int,NumTransactions:bigint,"
    "TotalTransactionValue:double",
    (warehouse, "top_merchants_per_year"): "year:int,rank:int,mcc:int,value:double",
    (quality, "null_profile"): "column_name:string,null_count:bigint,row_count:bigint",
    (quality, "cards_with_several_customers"):
        "cardno:string,customers:bigint,records:bigint,main_pid:int",
    (feed, "csv_ingest"): "file_name:string,line_no:int,received_at:timestamp_ntz,pid:int,pname:string,age:int,"
    "gender:string,cardno:string,card_brand:string,card_type:string,tdate:timestamp_ntz,amount:double,ttc:int,"
    "trans_type:string,mcc:int,merchant_city:string",
    (feed, "csv_ingest_quarantine"): "file_name:string,received_at:timestamp_ntz,line_no:int,line:string,reason:string",
    (feed, "feed_header_check"): "file_name:string,received_at:timestamp_ntz,header_status:string,data_lines:bigint",
    (feed, "late_arrival_report"): "file_day:date,records:bigint,late_records:bigint,max_days_late:int",
    (estimates, "approx_top_merchants"): "mcc:int,est_records:double",
    (estimates, "sampled_monthly_trends"): "year:int,month:int,est_transactions:double,est_value:double",
    (estimates, "approx_amount_quantiles_by_month"): "year:int,month:int,p50:double,p90:double,p99:double",
    (estimates, "approx_distinct_customers_by_city"): "merchant_city:string,approx_customers:double",
}


@pytest.mark.parametrize("module,name", list(SCHEMAS), ids=[n for _, n in SCHEMAS])
def test_output_schema(spark, module, name):
    df = getattr(module, name)(spark, str(data_root() / "sf0.001"))
    assert df.schema.simpleString() == f"struct<{SCHEMAS[(module, name)]}>"


@pytest.mark.parametrize("name", ["total_by_city", "transaction_cube", "customer_value_deciles", "fact", "star_schema"])
def test_no_python_in_plans(spark, name):
    df = getattr(warehouse, name)(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
