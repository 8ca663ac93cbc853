WITH ids AS (SELECT DISTINCT TRY_CAST(regexp_replace(BELONG_SALE, '^\s+|\s+$', '', 'g') AS BIGINT) AS id
             FROM loan_applications)
SELECT s.id, s.top_id FROM sale_staff s JOIN ids ON ids.id = s.id
