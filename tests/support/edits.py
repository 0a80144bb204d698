"""Reference Levenshtein distance using dynamic programming, for validating the indexed join."""


def edit_distance(a, b):
    """Return the minimum number of character insertions, deletions and substitutions to turn `a` into `b`."""
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        current_row = [i]
        for j, char_b in enumerate(b):
            substitution_cost = previous_row[j] + (char_a != char_b)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[j] + 1)
            )
        previous_row = current_row
    return previous_row[-1]
