SELECT diversity_id, school_id, if(share > 0.3::DOUBLE, 'high', 'low') AS diversity,
       total_enrollment, school_type, degree_length,
       in_state_tuition, in_state_total, out_of_state_tuition, out_of_state_total,
       (SELECT min(mapped_to) FROM lookups
        WHERE list_name = 'state_region' AND entry = m.state) AS region
FROM minority_shares m JOIN schools s ON m.school_name IS NOT DISTINCT FROM s.school_name
