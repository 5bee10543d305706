SELECT CAST(row_number() OVER (ORDER BY ca_total DESC NULLS LAST, pays NULLS LAST, segment NULLS LAST) AS INT)
           AS row_no, *
FROM (SELECT pays, segment, sum(total_depense) AS ca_total FROM {silver_rebuild} GROUP BY ALL)
QUALIFY row_no <= 10
