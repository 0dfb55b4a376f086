SELECT md5(CAST(id AS VARCHAR)) AS id, raw_branch.id AS branch_nk, name AS branch_name,
       street, city, province, country, zipcode AS zip_code
FROM raw_branch
