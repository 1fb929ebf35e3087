-- The export loses nothing.
$sorted_prep_times
