SELECT source_table, form, id, count(*) AS records,
       arg_min(coalesce('MISSING_REQUIRED: ' || missing_column, 'UNFIT_VALUE: ' || unfit_column),
               position) AS fault,
       fault IS NULL AS accepted
FROM typed_records
GROUP BY source_table, form, id
