-- Every stored line upserted into an empty line table: quantities add per (note, part), a null poisons the sum.
SELECT invoiceid, detailid,
       CAST(CASE WHEN count(quantity) = count(*) THEN sum(quantity) END AS BIGINT) AS quantity
FROM invoice_detail GROUP BY invoiceid, detailid
