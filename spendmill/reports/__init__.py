"""Read-only reports. Each takes DataFrames and returns a DataFrame.

Unless a report documents otherwise:

- cost means effective cost, summed exactly per currency, with null amounts treated as 0;
- a charge's day is the date prefix of its charge period, or null if that is not a valid date;
- rows are not deduplicated, strings are compared exactly, and null keys form their own group;
- a share or ratio is null when its denominator is 0.
"""
