-- Whether ventilation and vasopressors begin, end or go on in the four hours after each hour.
-- uses: treatment_states
SELECT icustay_id, own.hour_in, treatment,
       CASE WHEN bool_or(later.is_on <> own.is_on) THEN if(own.is_on, 'wean', 'onset')
            ELSE if(own.is_on, 'stay_on', 'stay_off') END AS transition,
       count(*) < 5 AS censored
FROM treatment_states own JOIN treatment_states later USING (icustay_id, treatment)
WHERE later.hour_in BETWEEN own.hour_in AND own.hour_in + 4
GROUP BY icustay_id, own.hour_in, treatment, own.is_on
