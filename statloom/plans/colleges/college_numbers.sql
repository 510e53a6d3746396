SELECT diversity_id, school_id, diversity, unnest(range(5)) AS place,
       unnest(['total_enrollment', 'in_state_tuition', 'in_state_total',
               'out_of_state_tuition', 'out_of_state_total']) AS column_name,
       unnest([total_enrollment, in_state_tuition, in_state_total,
               out_of_state_tuition, out_of_state_total]) AS x
FROM complete_colleges
