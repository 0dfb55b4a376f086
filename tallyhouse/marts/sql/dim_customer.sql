SELECT md5(CAST(id AS VARCHAR)) AS id, raw_customer.id AS customer_nk, name AS customer_name,
       customerno AS customer_no, categoryname AS category_name, npwpno AS npwp_no, pkpno AS pkp_no,
       email, mobilephone AS mobile_phone,
       billcity AS city, billprovince AS province, billcountry AS country, billzipcode AS zip_code,
       customerlimitamount AS customer_limit_amount, customerlimitage AS customer_limit_age,
       defaultinctax AS default_inc_tax, termname AS term_name, currencycode AS currency_code,
       extractedat AS effective_date, CAST(NULL AS DATE) AS end_date, true AS is_current
FROM raw_customer
