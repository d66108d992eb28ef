SELECT row_id, lasso, boost_a, boost_b, 0.5 * boost_a + 0.5 * boost_b AS blend_50_50,
    0.4 * boost_a + 0.6 * boost_b AS blend_40_60, 0.25 * boost_a + 0.75 * boost_b AS blend_25_75
FROM submission_template LEFT JOIN {{bulk_scoring}} USING (row_id)
