SELECT school_id, school_name, school_type, degree_length, unnest([1, 2, 3, 4]) AS cost_no,
       unnest(['in_state_tuition', 'in_state_total', 'out_of_state_tuition', 'out_of_state_total'])
           AS cost_name,
       unnest([in_state_tuition, in_state_total, out_of_state_tuition, out_of_state_total]) AS amount
FROM schools
