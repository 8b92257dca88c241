SELECT DISTINCT drug_id, pharmacy_name, province FROM {{series_sales}}
