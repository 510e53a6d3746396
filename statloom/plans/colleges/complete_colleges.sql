SELECT *
FROM college_table
WHERE isfinite(total_enrollment + in_state_tuition + in_state_total
               + out_of_state_tuition + out_of_state_total)
  AND school_type || degree_length || region IS NOT NULL
