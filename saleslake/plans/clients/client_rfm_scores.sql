SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY nb_achats) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_depense) - 1) // count(*) OVER () AS INT) AS m_score
FROM (SELECT * REPLACE (CAST(round(CAST(total_depense AS DECIMAL(30, 6)), 2) AS DOUBLE) AS total_depense)
      FROM {recency_frequency_spend})
