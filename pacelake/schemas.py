"""Key columns and schemas for the raw tables, JSON documents and silver tables."""

ATHLETE_KEY = ["athlete_id"]
RUN_KEY = ["athlete_id", "activity_id"]
FILE_KEY = ["athlete_id", "file_name"]
DOCUMENT_DAY_KEY = ["athlete_id", "doc_date"]
DOCUMENT_KEY = ["athlete_id", "kind", "doc_date"]

# Ordering columns for deduplicating fetches of the same document; the highest values take precedence.
DOCUMENT_VERSION_COLUMNS = ["fetched_at", "doc_id"]

# Ingestion timestamp columns. Every raw table except the athlete profiles has one of these.
ARRIVAL_COLUMNS = frozenset({"fetched_at", "synced_at", "saved_at"})

SIGNALS = [
    "distance",  # metres, cumulative
    "heart_rate",  # beats per minute
    "cadence",  # half of the steps per minute
    "enhanced_speed",  # metres per second
    "power",  # watts
    "stance_time",  # milliseconds of ground contact
    "vertical_oscillation",  # millimetres
    "vertical_ratio",  # percent
    "step_length",  # millimetres
    "enhanced_altitude",  # metres
    "temperature",  # degrees Celsius
]
SIGNAL_COLUMNS_DDL = ", ".join(f"{signal} double" for signal in SIGNALS)

FETCHED_DOCUMENTS_SCHEMA = """
    doc_id bigint, athlete_id bigint, kind string, doc_date date, fetched_at timestamp_ntz, payload string"""

RAW_SCHEMAS = {
    "run_samples": f"""
        athlete_id bigint, activity_id string, ts timestamp_ntz, {SIGNAL_COLUMNS_DDL}, synced_at timestamp_ntz""",
    "run_archives": """
        archive_id bigint, athlete_id bigint, file_name string, fetched_at timestamp_ntz, content binary""",
    "daily_docs": FETCHED_DOCUMENTS_SCHEMA,
    "snapshot_docs": FETCHED_DOCUMENTS_SCHEMA,
    "health_responses": """
        response_id bigint, athlete_id bigint, doc_date date, section string, fetched_at timestamp_ntz,
        payload string""",
    "activity_list": """
        entry_id bigint, athlete_id bigint, activity_id string, fetched_at timestamp_ntz, type_key string,
        start_time_local string, activity_name string, duration double, moving_duration double,
        calories double, average_hr double, max_hr double, total_sets bigint, active_sets bigint,
        total_reps bigint, activity_training_load double, difference_body_battery double,
        aerobic_training_effect double, anaerobic_training_effect double, training_effect_label string,
        hr_time_in_zone_1 double, hr_time_in_zone_2 double, hr_time_in_zone_3 double,
        hr_time_in_zone_4 double, hr_time_in_zone_5 double""",
    "zone_reports": """
        report_id bigint, athlete_id bigint, activity_id string, activity_date date, fetched_at timestamp_ntz,
        zones array<struct<zone_number bigint, secs_in_zone double, zone_low_boundary double>>""",
    "strength_logs": """
        log_id bigint, athlete_id bigint, activity_id string, activity_date date, fetched_at timestamp_ntz,
        exercise_sets array<struct<
            set_type string, start_time string, repetition_count bigint, weight double, duration double,
            exercises array<struct<category string, name string>>>>""",
    "athletes": """
        athlete_id bigint, lthr bigint, target_race_date date, target_pace_min_per_km double,
        shoes array<struct<name string, start_date date, max_km bigint>>,
        age bigint, weight_kg double, current_shoes string, primary_goal string""",
    "profile_edits": """
        edit_id bigint, athlete_id bigint, saved_at timestamp_ntz, target_race_date date,
        target_pace_min_per_km double, shoes_text string""",
    "checkins": """
        checkin_id bigint, athlete_id bigint, entry_date date, saved_at timestamp_ntz, soreness bigint,
        mood string, soreness_location string""",
    "action_plans": """
        plan_id bigint, athlete_id bigint, plan_date date, saved_at timestamp_ntz, readiness_analysis string,
        is_rest_day boolean, workout_title string,
        workout_blocks array<struct<
            block_type string, duration string, target_pace string, target_hr_zone bigint,
            instructions string>>,
        hydration_target_liters double, nutrition_advice string, gear_recommendation string""",
}

# Document kinds stored in each of the two document tables.
DOCUMENT_KINDS = {
    "daily_docs": ("sleep_data", "health_telemetry", "hydration"),
    "snapshot_docs": (
        "weight_history",
        "plan_list",
        "training_plan",
        "race_predictions",
        "lactate_threshold",
        "daily_inputs",
    ),
}

# Read schema for each kind of JSON document. Additional fields are allowed and ignored.
DOCUMENT_SCHEMAS = {
    "sleep_data": """struct<
        dailySleepDTO struct<
            calendarDate string, sleepTimeSeconds bigint, deepSleepSeconds bigint, lightSleepSeconds bigint,
            remSleepSeconds bigint, awakeSleepSeconds bigint,
            sleepScores struct<overall struct<value bigint, qualifierKey string>>,
            avgHeartRate double, averageRespirationValue double, averageSpO2Value double,
            avgSleepStress double, sleepScoreFeedback string>>""",
    "health_telemetry": """struct<
        date string,
        summary struct<
            restingHeartRate bigint, averageStressLevel bigint, totalSteps bigint,
            activeKilocalories double, totalDistanceMeters double>,
        hrv struct<hrvSummary struct<weeklyAvg bigint, lastNightAvg bigint, status string>>,
        body_battery array<struct<bodyBatteryValuesArray array<array<bigint>>>>,
        training_status struct<
            trainingStatusPhrase string,
            mostRecentVO2Max struct<generic struct<vo2MaxPreciseValue double>>>>""",
    "hydration": """struct<
        calendarDate string, valueInML double, goalInML double, sweatLossInML double,
        activityIntakeInML double, lastEntryTimestampLocal string>""",
    "weight_history": """struct<
        dailyWeightSummaries array<struct<
            summaryDate string,
            latestWeight struct<
                weight double, bmi double, bodyFat double, muscleMass double, sourceType string>>>>""",
    "plan_list": """struct<
        trainingPlanList array<struct<
            trainingPlanId string, createDate string, trainingStatus struct<statusKey string>>>>""",
    "training_plan": """struct<
        name string, endDate string,
        taskList array<struct<
            calendarDate string,
            taskWorkout struct<
                restDay boolean, scheduledDate string, workoutName string, workoutDescription string,
                estimatedDurationInSecs double, trainingEffectLabel string,
                sportType struct<sportTypeKey string>, adaptiveCoachingWorkoutStatus string,
                priorityType string>>>>""",
    "race_predictions": """struct<
        calendarDate string, time5K double, time10K double, timeHalfMarathon double, timeMarathon double>""",
    "lactate_threshold": "struct<speed_and_heart_rate struct<heartRate double>>",
    "daily_inputs": "map<string, struct<soreness bigint>>",
    "athlete_config": """struct<
        lthr bigint, target_race_date string, target_pace_min_per_km double,
        shoes array<struct<name string, start_date string, max_km bigint>>,
        age bigint, weight_kg double, current_shoes string, primary_goal string>""",
    "hr_zones": "struct<date string, zones map<string, struct<seconds_in_zone double, zone_low_boundary double>>>",
    "strength_training": """struct<
        date string, name string, duration_sec double, moving_duration_sec double, calories double, avg_hr double,
        max_hr double, total_sets bigint, active_sets bigint, total_reps bigint, training_load double,
        body_battery_drain double, aerobic_te double, anaerobic_te double, training_effect_label string,
        hr_time_in_zone_1 double, hr_time_in_zone_2 double, hr_time_in_zone_3 double,
        hr_time_in_zone_4 double, hr_time_in_zone_5 double>""",
    "strength_sets": """struct<
        date string,
        exercise_sets array<struct<
            setType string, startTime string, repetitionCount bigint, weight double, duration double,
            exercises array<struct<category string, name string>>>>>""",
}

SILVER_SCHEMAS = {
    "sleep": """
        athlete_id bigint, doc_date date, date date, sleep_time_seconds bigint, deep_sleep_seconds bigint,
        light_sleep_seconds bigint, rem_sleep_seconds bigint, awake_sleep_seconds bigint, sleep_score bigint,
        sleep_score_qualifier string, avg_heart_rate double, avg_respiration double, avg_spo2 double,
        avg_stress double, sleep_score_feedback string, fetched_at timestamp_ntz, doc_id bigint""",
    "health": """
        athlete_id bigint, doc_date date, date date, resting_heart_rate bigint, avg_stress_level bigint,
        steps bigint, active_calories double, total_distance_meters double, hrv_weekly_avg bigint,
        hrv_last_night_avg bigint, hrv_status string, body_battery_end bigint, training_status_phrase string,
        vo2_max double, fetched_at timestamp_ntz, doc_id bigint""",
    "hydration": """
        athlete_id bigint, doc_date date, date date, intake_ml double, goal_ml double, sweat_loss_ml double,
        activity_intake_ml double, last_entry_local string, fetched_at timestamp_ntz, doc_id bigint""",
    "weight": """
        athlete_id bigint, entry_no bigint, date date, weight_kg double, bmi double, body_fat_pct double,
        muscle_mass_kg double, source_type string""",
    "hr_zones": """
        athlete_id bigint, activity_id string, date date,
        pct_z1 double, pct_z2 double, pct_z3 double, pct_z4 double, pct_z5 double,
        z1_low_bpm double, z2_low_bpm double, z3_low_bpm double, z4_low_bpm double, z5_low_bpm double,
        total_seconds_in_zones double""",
    "strength_sessions": """
        athlete_id bigint, activity_id string, date date, name string, duration_min double, active_min double,
        calories double, avg_hr double, max_hr double, total_sets bigint, active_sets bigint,
        total_reps bigint, training_load double, body_battery_drain double, aerobic_te double,
        anaerobic_te double, training_effect_label string,
        pct_z1 double, pct_z2 double, pct_z3 double, pct_z4 double, pct_z5 double""",
    "strength_sets": """
        athlete_id bigint, activity_id string, set_no bigint, exercise_no bigint, date date,
        set_start_time timestamp_ntz, exercise_category string, exercise_name string, reps bigint,
        weight_kg double, duration_sec double""",
    "runs": f"""
        athlete_id bigint, activity_id string, ts timestamp_ntz, {SIGNAL_COLUMNS_DDL}, synced_at timestamp_ntz,
        archive_id bigint, record_no bigint, extra map<string, double>, run_month date""",
}
